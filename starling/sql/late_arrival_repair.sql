WITH versions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY _ingested_at DESC) AS rk
                 FROM reviews WHERE updated_at IS NOT NULL) WHERE rk = 1)
SELECT id, customer_id, product_id, star_rating, helpful_votes, total_votes, marketplace, verified_purchase,
       review_headline, review_body, created_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current
FROM versions
