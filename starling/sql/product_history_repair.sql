-- uses: dim_product
SELECT product_key, product_id, product_title, currency, price, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM dim_product WINDOW w AS (PARTITION BY product_id ORDER BY valid_from, product_key)
