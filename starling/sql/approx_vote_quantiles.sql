WITH clean AS (
  SELECT DISTINCT id, customer_id, product_id, star_rating, coalesce(helpful_votes, 0) AS helpful_votes,
         coalesce(total_votes, 0) AS total_votes, coalesce(marketplace, 'Unknown') AS marketplace,
         coalesce(verified_purchase, 'N') AS verified_purchase, coalesce(review_headline, '') AS review_headline,
         coalesce(review_body, '') AS review_body, updated_at
  FROM reviews
  WHERE id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND star_rating IS NOT NULL),
valid AS (
  SELECT trim(marketplace, ' ') AS marketplace, total_votes FROM clean
  WHERE lower(trim(star_rating, ' ')) IN ('one', '1', '1 star', '1*', '*', 'two', '2', '2 stars', '2*', '**',
           'three', '3', '3 stars', '3*', '***', 'four', '4', '4 stars', '4*', '****',
           'five', '5', '5 stars', '5*', '*****')),
ranked AS (
  SELECT marketplace, total_votes, row_number() OVER (PARTITION BY marketplace ORDER BY total_votes) AS rn,
         count(*) OVER (PARTITION BY marketplace) AS n
  FROM valid)
SELECT marketplace, max(n) AS reviews,
       CAST(min(total_votes) FILTER (WHERE rn >= ceil(0.5 * n)) AS INTEGER) AS median_total_votes,
       CAST(min(total_votes) FILTER (WHERE rn >= ceil(0.9 * n)) AS INTEGER) AS p90_total_votes
FROM ranked GROUP BY marketplace
