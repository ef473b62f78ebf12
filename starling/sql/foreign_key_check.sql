WITH pairs AS (
  SELECT 'reviews.customer_id' AS relation, CAST(c.customer_id AS VARCHAR) AS missing_key FROM reviews c
   WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers p WHERE p.id = c.customer_id)
  UNION ALL SELECT 'reviews.product_id', c.product_id FROM reviews c
   WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_versions p WHERE p.product_id = c.product_id)
  UNION ALL SELECT 'shopper_addresses.customer_id', CAST(c.customer_id AS VARCHAR) FROM shopper_addresses c
   WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers p WHERE p.id = c.customer_id)
  UNION ALL SELECT 'shopper_addresses.location_id', c.location_id FROM shopper_addresses c
   WHERE c.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM addresses p WHERE p.id = c.location_id)
  UNION ALL SELECT 'shopper_phones.customer_id', CAST(c.customer_id AS VARCHAR) FROM shopper_phones c
   WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers p WHERE p.id = c.customer_id)
  UNION ALL SELECT 'shopper_phones.phone_id', c.phone_id FROM shopper_phones c
   WHERE c.phone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM phones p WHERE p.id = c.phone_id)
  UNION ALL SELECT 'product_categories.product_id', c.product_id FROM product_categories c
   WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_versions p WHERE p.product_id = c.product_id)
  UNION ALL SELECT 'product_categories.category_id', CAST(c.category_id AS VARCHAR) FROM product_categories c
   WHERE c.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.id = c.category_id))
SELECT relation, missing_key, count(*) AS child_rows FROM pairs GROUP BY relation, missing_key
