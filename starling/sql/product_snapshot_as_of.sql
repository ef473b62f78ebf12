-- uses: dim_product
SELECT product_id, product_key, product_title, currency, price
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, product_key DESC) AS rk
      FROM dim_product
      WHERE valid_from <= DATE '2012-06-30' AND (valid_to IS NULL OR DATE '2012-06-30' < valid_to))
WHERE rk = 1
