-- uses: fact_review dim_date
SELECT d.full_date - CAST(isodow(d.full_date) - 1 AS INTEGER) AS week_start, count(*) AS review_count,
       avg(f.star_rating) AS avg_rating, CAST(sum(f.helpful_votes) AS BIGINT) AS helpful_votes,
       count(*) FILTER (WHERE f.verified_purchase) AS verified_reviews
FROM fact_review f JOIN dim_date d ON d.date_key = f.date_key
WHERE f.is_current
GROUP BY 1
