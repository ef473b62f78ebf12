-- uses: dim_product
SELECT product_key, product_id, valid_from, previous_price, price, price - previous_price AS price_change,
       CASE WHEN previous_price <> 0 THEN CAST(price - previous_price AS DOUBLE) / CAST(previous_price AS DOUBLE) END
         AS pct_change
FROM (SELECT *, lag(price) OVER w AS previous_price, row_number() OVER w AS pos FROM dim_product
      WINDOW w AS (PARTITION BY product_id ORDER BY valid_from, product_key))
WHERE pos > 1
