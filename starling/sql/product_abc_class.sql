-- uses: fact_review dim_product
WITH counts AS (
  SELECT p.product_id, count(*) AS review_count FROM fact_review f JOIN dim_product p ON p.product_key = f.product_key
  WHERE f.is_current GROUP BY p.product_id),
ranked AS (
  SELECT *, sum(review_count) OVER (ORDER BY review_count DESC, product_id ROWS UNBOUNDED PRECEDING) AS cum,
         sum(review_count) OVER () AS total
  FROM counts)
SELECT product_id, review_count, cum / total AS cumulative_share,
       CASE WHEN (cum - review_count) / total < 0.8 THEN 'A' WHEN (cum - review_count) / total < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
