-- uses: fact_review dim_customer dim_date
WITH cust AS (
  SELECT customer_key, date_trunc('month', signup_date) AS cohort_month FROM dim_customer WHERE signup_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cust GROUP BY cohort_month),
act AS (
  SELECT c.cohort_month,
         CAST((year(d.full_date) * 12 + month(d.full_date)) - (year(c.cohort_month) * 12 + month(c.cohort_month))
              AS INTEGER) AS months_since_signup,
         count(DISTINCT f.customer_key) AS active_customers
  FROM fact_review f JOIN dim_date d ON d.date_key = f.date_key JOIN cust c ON c.customer_key = f.customer_key
  WHERE f.is_current GROUP BY 1, 2)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, a.months_since_signup, s.cohort_size, a.active_customers
FROM act a JOIN sizes s ON s.cohort_month = a.cohort_month
