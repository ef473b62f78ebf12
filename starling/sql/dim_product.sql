WITH batch AS (
  SELECT load, trim(product_id, ' ') AS product_id, trim(product_title, ' ') AS product_title,
         trim(currency, ' ') AS currency, price, source_created_at, source_updated_at
  FROM (SELECT DISTINCT _ingested_at AS load, product_id, product_title, currency, price,
               created_at AS source_created_at, updated_at AS source_updated_at
        FROM product_versions
        WHERE product_id IS NOT NULL AND product_title IS NOT NULL AND currency IS NOT NULL AND price IS NOT NULL
          AND created_at IS NOT NULL AND updated_at IS NOT NULL)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load ORDER BY product_id, source_updated_at, product_title, currency,
                                 price, source_created_at) AS r
  FROM batch),
offsets AS (
  SELECT load, coalesce(sum(n) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT load, count(*) AS n FROM batch GROUP BY load)),
versions AS (
  SELECT o.off + n.r AS product_key, n.*,
         lead(n.source_updated_at) OVER w AS next_ts, lead(n.load) OVER w AS next_load
  FROM numbered n JOIN offsets o ON o.load = n.load
  WINDOW w AS (PARTITION BY product_id ORDER BY n.load, source_updated_at, product_title, currency, price,
               source_created_at))
SELECT product_key, product_id, product_title, currency, price, source_updated_at AS valid_from,
       next_ts AS valid_to, next_load IS NULL AS is_current
FROM versions
