-- uses: fact_review dim_product dim_date bridge_product_category dim_category
WITH cats AS (
  SELECT DISTINCT p.product_id, c.category_name
  FROM bridge_product_category b JOIN dim_category c ON c.category_key = b.category_key
  JOIN dim_product p ON p.product_key = b.product_key),
per AS (
  SELECT p.product_id, count(*) AS review_count, avg(f.star_rating) AS avg_rating FROM fact_review f
  JOIN dim_date d ON d.date_key = f.date_key JOIN dim_product p ON p.product_key = f.product_key
  WHERE f.is_current GROUP BY p.product_id),
ranked AS (
  SELECT cats.category_name, per.product_id, per.review_count, per.avg_rating,
         row_number() OVER (PARTITION BY cats.category_name ORDER BY per.review_count DESC, per.product_id) AS rank
  FROM per JOIN cats ON cats.product_id = per.product_id)
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_id, review_count, avg_rating FROM ranked WHERE rank <= 10
