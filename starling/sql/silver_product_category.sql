WITH kept AS (
  SELECT DISTINCT id AS product_category_id, product_id, category_id FROM product_categories
  WHERE id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL)
SELECT product_category_id, trim(product_id, ' ') AS product_id, category_id FROM kept
