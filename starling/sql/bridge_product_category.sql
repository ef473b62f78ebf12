-- uses: dim_category
WITH category_batch AS (
  SELECT DISTINCT _ingested_at AS load, id AS category_id FROM categories WHERE id IS NOT NULL AND category_name IS NOT NULL),
category_first AS (SELECT category_id, min(load) AS first_load FROM category_batch GROUP BY category_id),
product_batch AS (
  SELECT load, trim(product_id, ' ') AS product_id, trim(product_title, ' ') AS product_title,
         trim(currency, ' ') AS currency, price, source_created_at, source_updated_at
  FROM (SELECT DISTINCT _ingested_at AS load, product_id, product_title, currency, price,
               created_at AS source_created_at, updated_at AS source_updated_at
        FROM product_versions
        WHERE product_id IS NOT NULL AND product_title IS NOT NULL AND currency IS NOT NULL AND price IS NOT NULL
          AND created_at IS NOT NULL AND updated_at IS NOT NULL)),
product_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load ORDER BY product_id, source_updated_at, product_title, currency,
                                 price, source_created_at) AS r,
         row_number() OVER (PARTITION BY load, product_id ORDER BY source_updated_at DESC, product_title DESC,
                              currency DESC, price DESC, source_created_at DESC) AS from_end
  FROM product_batch),
product_offsets AS (
  SELECT load, coalesce(sum(n) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT load, count(*) AS n FROM product_batch GROUP BY load)),
product_current AS (
  SELECT n.product_id, n.load AS cur_from, lead(n.load) OVER (PARTITION BY n.product_id ORDER BY n.load) AS cur_to,
         o.off + n.r AS product_key
  FROM product_numbered n JOIN product_offsets o ON o.load = n.load WHERE n.from_end = 1),
links AS (
  SELECT DISTINCT _ingested_at AS load, id AS product_category_id, trim(product_id, ' ') AS product_id, category_id
  FROM (SELECT DISTINCT * FROM product_categories
        WHERE id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL)),
keyed AS (
  SELECT l.load, l.product_category_id, p.product_key, k.category_key
  FROM links l
  JOIN category_first cf ON cf.category_id = l.category_id AND cf.first_load <= l.load
  JOIN dim_category k ON k.category_id = l.category_id
  JOIN product_current p ON p.product_id = l.product_id AND p.cur_from <= l.load AND (p.cur_to IS NULL OR l.load < p.cur_to)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load ORDER BY product_category_id) AS r,
         min(load) OVER (PARTITION BY product_category_id) AS first_load,
         max(load) OVER (PARTITION BY product_category_id) AS last_load
  FROM keyed),
offsets AS (
  SELECT load, coalesce(sum(m) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT l.load, coalesce(max(n.r), 0) AS m FROM (SELECT DISTINCT load FROM keyed) l
        LEFT JOIN numbered n ON n.load = l.load AND n.load = n.first_load GROUP BY l.load)),
keys AS (
  SELECT n.product_category_id, o.off + n.r AS product_category_key
  FROM numbered n JOIN offsets o ON o.load = n.load WHERE n.load = n.first_load)
SELECT k.product_category_key, n.product_category_id, n.product_key, n.category_key
FROM numbered n JOIN keys k ON k.product_category_id = n.product_category_id
WHERE n.load = n.last_load
