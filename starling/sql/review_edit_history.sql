WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC) AS rk,
         CASE lower(trim(star_rating, ' '))
           WHEN 'one' THEN 1 WHEN '1' THEN 1 WHEN '1 star' THEN 1 WHEN '1*' THEN 1 WHEN '*' THEN 1
           WHEN 'two' THEN 2 WHEN '2' THEN 2 WHEN '2 stars' THEN 2 WHEN '2*' THEN 2 WHEN '**' THEN 2
           WHEN 'three' THEN 3 WHEN '3' THEN 3 WHEN '3 stars' THEN 3 WHEN '3*' THEN 3 WHEN '***' THEN 3
           WHEN 'four' THEN 4 WHEN '4' THEN 4 WHEN '4 stars' THEN 4 WHEN '4*' THEN 4 WHEN '****' THEN 4
           WHEN 'five' THEN 5 WHEN '5' THEN 5 WHEN '5 stars' THEN 5 WHEN '5*' THEN 5 WHEN '*****' THEN 5
         END AS stars
  FROM reviews)
SELECT id, count(*) AS landings, count(DISTINCT updated_at) AS versions, min(_ingested_at) AS first_landed,
       max(updated_at) AS last_change, count(DISTINCT stars) AS ratings_seen,
       bool_or(_is_deleted) FILTER (WHERE rk = 1) AS deleted
FROM ranked GROUP BY id
