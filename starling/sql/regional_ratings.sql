-- uses: fact_review dim_date bridge_customer_location dim_location
WITH regions AS (
  SELECT DISTINCT b.customer_key, l.country, l.state
  FROM bridge_customer_location b JOIN dim_location l ON l.location_key = b.location_key WHERE b.is_current),
shares AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY customer_key) AS share FROM regions)
SELECT d.year, s.country, s.state, sum(coalesce(s.share, 1)) AS weighted_reviews,
       sum(coalesce(s.share, 1) * f.star_rating) / sum(coalesce(s.share, 1)) AS avg_rating,
       count(DISTINCT f.customer_key) AS customers
FROM fact_review f JOIN dim_date d ON d.date_key = f.date_key LEFT JOIN shares s ON s.customer_key = f.customer_key
WHERE f.is_current
GROUP BY d.year, s.country, s.state
