-- uses: fact_review dim_customer dim_date
SELECT d.year, d.quarter, c.sex, count(*) AS review_count, avg(f.star_rating) AS avg_rating
FROM fact_review f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_customer c ON c.customer_key = f.customer_key
WHERE f.is_current
GROUP BY d.year, d.quarter, c.sex
