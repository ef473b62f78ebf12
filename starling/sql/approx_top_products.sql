WITH counts AS (SELECT product_id, count(*) AS approx_rows FROM reviews WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, approx_rows FROM counts
WHERE approx_rows >= 0.01 * (SELECT count(*) FROM reviews WHERE product_id IS NOT NULL)
