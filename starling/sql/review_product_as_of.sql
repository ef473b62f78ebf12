-- uses: fact_review dim_product dim_date
WITH cur AS (
  SELECT f.review_key, f.review_id, d.full_date, p.product_id FROM fact_review f
  JOIN dim_date d ON d.date_key = f.date_key JOIN dim_product p ON p.product_key = f.product_key WHERE f.is_current)
SELECT review_key, review_id, full_date, product_id, product_key_at_review, price_at_review FROM (
  SELECT cur.*, v.product_key AS product_key_at_review, v.price AS price_at_review,
         row_number() OVER (PARTITION BY cur.review_key ORDER BY v.valid_from DESC NULLS LAST,
                            v.product_key DESC NULLS LAST) AS rk
  FROM cur LEFT JOIN dim_product v ON v.product_id = cur.product_id AND v.valid_from <= cur.full_date
                                   AND (v.valid_to IS NULL OR cur.full_date < v.valid_to))
WHERE rk = 1
