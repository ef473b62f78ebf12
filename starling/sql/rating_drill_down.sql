-- uses: fact_review dim_date
WITH cur AS (SELECT d.year, d.quarter, d.month, f.star_rating FROM fact_review f JOIN dim_date d ON d.date_key = f.date_key
             WHERE f.is_current)
SELECT 0 AS level, year, quarter, month, count(*) AS review_count, avg(star_rating) AS avg_rating FROM cur
GROUP BY year, quarter, month
UNION ALL SELECT 1, year, quarter, NULL, count(*), avg(star_rating) FROM cur GROUP BY year, quarter
UNION ALL SELECT 2, year, NULL, NULL, count(*), avg(star_rating) FROM cur GROUP BY year
UNION ALL SELECT 3, NULL, NULL, NULL, count(*), avg(star_rating) FROM cur HAVING count(*) > 0
