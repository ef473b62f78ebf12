WITH kept AS (
  SELECT DISTINCT product_id, product_title, currency, price, created_at AS source_created_at,
         updated_at AS source_updated_at
  FROM product_versions
  WHERE product_id IS NOT NULL AND product_title IS NOT NULL AND currency IS NOT NULL AND price IS NOT NULL
    AND created_at IS NOT NULL AND updated_at IS NOT NULL)
SELECT trim(product_id, ' ') AS product_id, trim(product_title, ' ') AS product_title, trim(currency, ' ') AS currency,
       price, source_created_at, source_updated_at
FROM kept
