WITH landed AS (
  SELECT 'shoppers' AS table_name, _batch_id, CAST(id AS VARCHAR) AS id FROM shoppers
  UNION ALL SELECT 'addresses', _batch_id, id FROM addresses
  UNION ALL SELECT 'shopper_addresses', _batch_id, CAST(id AS VARCHAR) FROM shopper_addresses
  UNION ALL SELECT 'phones', _batch_id, id FROM phones
  UNION ALL SELECT 'shopper_phones', _batch_id, CAST(id AS VARCHAR) FROM shopper_phones
  UNION ALL SELECT 'categories', _batch_id, CAST(id AS VARCHAR) FROM categories
  UNION ALL SELECT 'product_versions', _batch_id, id FROM product_versions
  UNION ALL SELECT 'product_categories', _batch_id, CAST(id AS VARCHAR) FROM product_categories
  UNION ALL SELECT 'reviews', _batch_id, id FROM reviews)
SELECT table_name, _batch_id AS batch_id, id, count(*) AS row_count
FROM landed GROUP BY table_name, _batch_id, id
HAVING count(*) > 1 OR id IS NULL
