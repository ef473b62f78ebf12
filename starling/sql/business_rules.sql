WITH clean AS (
  SELECT DISTINCT id, customer_id, product_id, star_rating, coalesce(helpful_votes, 0) AS helpful_votes,
         coalesce(total_votes, 0) AS total_votes, coalesce(marketplace, 'Unknown') AS marketplace,
         coalesce(verified_purchase, 'N') AS verified_purchase, coalesce(review_headline, '') AS review_headline,
         coalesce(review_body, '') AS review_body, updated_at
  FROM reviews
  WHERE id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND star_rating IS NOT NULL),
ratings(spelling, stars) AS (VALUES
  ('one', 1), ('1', 1), ('1 star', 1), ('1*', 1), ('*', 1),
  ('two', 2), ('2', 2), ('2 stars', 2), ('2*', 2), ('**', 2),
  ('three', 3), ('3', 3), ('3 stars', 3), ('3*', 3), ('***', 3),
  ('four', 4), ('4', 4), ('4 stars', 4), ('4*', 4), ('****', 4),
  ('five', 5), ('5', 5), ('5 stars', 5), ('5*', 5), ('*****', 5)),
silver AS (
  SELECT trim(id, ' ') AS review_id, customer_id, trim(product_id, ' ') AS product_id,
         CAST(r.stars AS INTEGER) AS star_rating, helpful_votes, total_votes, trim(marketplace, ' ') AS marketplace,
         lower(trim(verified_purchase, ' ')) IN ('yes', 'y', 'true', 't', '1', 'verified', 'purchased', 'confirmed')
           AS verified_purchase,
         trim(review_headline, ' ') AS review_headline, trim(review_body, ' ') AS review_body,
         updated_at AS modified_date
  FROM clean JOIN ratings r ON lower(trim(clean.star_rating, ' ')) = r.spelling),
checked AS (
  SELECT *, list_filter([
      CASE WHEN helpful_votes < 0 OR total_votes < 0 THEN 'votes_non_negative' END,
      CASE WHEN helpful_votes > total_votes THEN 'helpful_within_total' END,
      CASE WHEN NOT regexp_full_match(marketplace, '[A-Z]{2}') THEN 'marketplace_code' END], lambda x: x IS NOT NULL)
    AS failed_rules
  FROM silver)
SELECT *, len(failed_rules) = 0 AS passed FROM checked
