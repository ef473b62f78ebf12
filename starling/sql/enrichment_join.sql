-- uses: silver_review dim_product
SELECT s.*, p.product_title, p.currency, p.price
FROM silver_review s LEFT JOIN dim_product p ON p.product_id = s.product_id AND p.is_current
