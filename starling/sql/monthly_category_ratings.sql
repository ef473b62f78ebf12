-- uses: fact_review dim_product dim_date bridge_product_category dim_category
WITH cats AS (
  SELECT DISTINCT p.product_id, c.category_name
  FROM bridge_product_category b JOIN dim_category c ON c.category_key = b.category_key
  JOIN dim_product p ON p.product_key = b.product_key),
cur AS (
  SELECT p.product_id, d.year, d.month, f.star_rating FROM fact_review f
  JOIN dim_date d ON d.date_key = f.date_key JOIN dim_product p ON p.product_key = f.product_key WHERE f.is_current)
SELECT cur.year, cur.month, cats.category_name, count(*) AS review_count, avg(cur.star_rating) AS avg_rating
FROM cur JOIN cats ON cats.product_id = cur.product_id
GROUP BY cur.year, cur.month, cats.category_name
