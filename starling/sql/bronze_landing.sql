-- The batch id is the job's fixed id for the reviews batch of the 2012-01-02 01:01:01 UTC run.
WITH mark AS (
  SELECT coalesce(max(updated_at), DATE '1999-01-01') AS w FROM reviews
  WHERE _ingested_at < TIMESTAMPTZ '2012-01-02 01:01:01+00')
SELECT id, customer_id, product_id, star_rating, helpful_votes, total_votes, marketplace, verified_purchase,
       review_headline, review_body, created_at, updated_at,
       TIMESTAMPTZ '2012-01-02 01:01:01+00' AS _ingested_at, '2e9ff7ea-f1e5-53bb-baa9-06483ce5cecc' AS _batch_id,
       false AS _is_deleted
FROM reviews, mark
WHERE updated_at > mark.w AND updated_at <= DATE '2012-01-02'
