-- uses: fact_review dim_date
WITH cur AS (SELECT f.customer_key, d.full_date, d.year, d.month FROM fact_review f
             JOIN dim_date d ON d.date_key = f.date_key WHERE f.is_current),
firsts AS (SELECT customer_key, min(full_date) AS first_day FROM cur GROUP BY customer_key)
SELECT c.year, c.month, count(DISTINCT c.customer_key) AS active_customers,
       count(DISTINCT c.customer_key) FILTER (WHERE year(f.first_day) = c.year AND month(f.first_day) = c.month)
         AS new_customers,
       count(DISTINCT c.customer_key) - count(DISTINCT c.customer_key)
         FILTER (WHERE year(f.first_day) = c.year AND month(f.first_day) = c.month) AS returning_customers
FROM cur c JOIN firsts f ON f.customer_key = c.customer_key
GROUP BY c.year, c.month
