-- uses: fact_review dim_date
SELECT f.marketplace, d.year, count(*) AS review_count, avg(f.star_rating) AS avg_rating,
       count(*) FILTER (WHERE f.verified_purchase) AS verified_reviews, count(DISTINCT f.customer_key) AS customers
FROM fact_review f JOIN dim_date d ON d.date_key = f.date_key
WHERE f.is_current
GROUP BY f.marketplace, d.year
