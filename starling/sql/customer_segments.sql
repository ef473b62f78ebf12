-- uses: fact_review dim_customer dim_date
SELECT c.customer_id, count(*) AS review_count, avg(f.star_rating) AS avg_rating, min(d.full_date) AS first_review,
       max(d.full_date) AS last_review,
       CASE WHEN count(*) >= 20 THEN 'heavy' WHEN count(*) >= 5 THEN 'regular' ELSE 'light' END AS segment
FROM fact_review f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_customer c ON c.customer_key = f.customer_key
WHERE f.is_current
GROUP BY c.customer_id
