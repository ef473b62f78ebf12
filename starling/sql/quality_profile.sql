WITH flags AS (
  SELECT customer_id IS NOT NULL AND product_id IS NOT NULL AND star_rating IS NOT NULL AND updated_at IS NOT NULL
           AS complete,
         coalesce(lower(trim(star_rating, ' ')) IN ('one', '1', '1 star', '1*', '*', 'two', '2', '2 stars', '2*', '**',
           'three', '3', '3 stars', '3*', '***', 'four', '4', '4 stars', '4*', '****',
           'five', '5', '5 stars', '5*', '*****'), false) AS valid,
         coalesce(lower(trim(verified_purchase, ' ')) IN ('yes', 'y', 'true', 't', '1', 'verified', 'purchased',
           'confirmed', 'no', 'n', 'false', 'f', '0', 'not verified', 'unverified', 'not purchased'), false) AS accurate,
         helpful_votes IS NOT NULL AND total_votes IS NOT NULL AS has_votes,
         helpful_votes <= total_votes AS consistent,
         updated_at IS NOT NULL AS dated,
         date_diff('day', updated_at, CAST(timezone('UTC', _ingested_at) AS DATE)) BETWEEN 0 AND 7 AS timely
  FROM reviews),
a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE complete) AS complete, count(*) FILTER (WHERE valid) AS valid,
         count(*) FILTER (WHERE accurate) AS accurate, count(*) FILTER (WHERE has_votes) AS n_votes,
         count(*) FILTER (WHERE has_votes AND consistent) AS consistent, count(*) FILTER (WHERE dated) AS n_dated,
         count(*) FILTER (WHERE dated AND timely) AS timely
  FROM flags)
SELECT 'completeness' AS metric, CASE WHEN n > 0 THEN complete / n END AS rate, n AS rows_checked FROM a
UNION ALL SELECT 'validity', CASE WHEN n > 0 THEN valid / n END, n FROM a
UNION ALL SELECT 'accuracy', CASE WHEN n > 0 THEN accurate / n END, n FROM a
UNION ALL SELECT 'consistency', CASE WHEN n_votes > 0 THEN consistent / n_votes END, n_votes FROM a
UNION ALL SELECT 'timeliness', CASE WHEN n_dated > 0 THEN timely / n_dated END, n_dated FROM a
