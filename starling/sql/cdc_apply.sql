WITH before AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC) AS rk
                 FROM reviews WHERE _ingested_at < TIMESTAMPTZ '2012-01-02 00:00:00+00') WHERE rk = 1 AND NOT _is_deleted),
log AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC) AS rk
                 FROM reviews WHERE _ingested_at >= TIMESTAMPTZ '2012-01-02 00:00:00+00') WHERE rk = 1)
SELECT id, customer_id, product_id, star_rating, helpful_votes, total_votes, marketplace, verified_purchase,
       review_headline, review_body, created_at, updated_at
FROM before WHERE id NOT IN (SELECT id FROM log)
UNION ALL
SELECT id, customer_id, product_id, star_rating, helpful_votes, total_votes, marketplace, verified_purchase,
       review_headline, review_body, created_at, updated_at
FROM log WHERE NOT _is_deleted
