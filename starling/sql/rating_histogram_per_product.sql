-- uses: fact_review dim_product dim_date
SELECT p.product_id,
       count(*) FILTER (WHERE f.star_rating = 1) AS stars_1, count(*) FILTER (WHERE f.star_rating = 2) AS stars_2,
       count(*) FILTER (WHERE f.star_rating = 3) AS stars_3, count(*) FILTER (WHERE f.star_rating = 4) AS stars_4,
       count(*) FILTER (WHERE f.star_rating = 5) AS stars_5, count(*) AS review_count, avg(f.star_rating) AS avg_rating
FROM fact_review f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_product p ON p.product_key = f.product_key
WHERE f.is_current
GROUP BY p.product_id
