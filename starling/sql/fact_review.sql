WITH customer_batch AS (
  SELECT DISTINCT _ingested_at AS load, id AS customer_id FROM shoppers WHERE id IS NOT NULL),
customer_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load ORDER BY customer_id) AS r,
         min(load) OVER (PARTITION BY customer_id) AS first_load
  FROM customer_batch),
customer_spent AS (
  SELECT l.load, coalesce(max(n.r), 0) AS m
  FROM (SELECT DISTINCT load FROM customer_batch) l
  LEFT JOIN customer_numbered n ON n.load = l.load AND n.load = n.first_load
  GROUP BY l.load),
customer_offsets AS (
  SELECT load, coalesce(sum(m) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM customer_spent),
customers AS (
  SELECT n.customer_id, n.first_load, o.off + n.r AS customer_key
  FROM customer_numbered n JOIN customer_offsets o ON o.load = n.load WHERE n.load = n.first_load),
product_batch AS (
  SELECT load, trim(product_id, ' ') AS product_id, trim(product_title, ' ') AS product_title,
         trim(currency, ' ') AS currency, price, source_created_at, source_updated_at
  FROM (SELECT DISTINCT _ingested_at AS load, product_id, product_title, currency, price,
               created_at AS source_created_at, updated_at AS source_updated_at
        FROM product_versions
        WHERE product_id IS NOT NULL AND product_title IS NOT NULL AND currency IS NOT NULL AND price IS NOT NULL
          AND created_at IS NOT NULL AND updated_at IS NOT NULL)),
product_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load ORDER BY product_id, source_updated_at, product_title, currency,
                                 price, source_created_at) AS r,
         row_number() OVER (PARTITION BY load, product_id ORDER BY source_updated_at DESC, product_title DESC,
                              currency DESC, price DESC, source_created_at DESC) AS from_end
  FROM product_batch),
product_offsets AS (
  SELECT load, coalesce(sum(n) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT load, count(*) AS n FROM product_batch GROUP BY load)),
product_current AS (
  SELECT n.product_id, n.load AS cur_from, lead(n.load) OVER (PARTITION BY n.product_id ORDER BY n.load) AS cur_to,
         o.off + n.r AS product_key
  FROM product_numbered n JOIN product_offsets o ON o.load = n.load WHERE n.from_end = 1),
review_filled AS (
  SELECT DISTINCT _ingested_at AS load, id AS review_id, customer_id, product_id, star_rating,
         coalesce(helpful_votes, 0) AS helpful_votes, coalesce(total_votes, 0) AS total_votes,
         coalesce(marketplace, 'Unknown') AS marketplace, coalesce(verified_purchase, 'N') AS verified_purchase,
         coalesce(review_headline, '') AS review_headline, coalesce(review_body, '') AS review_body,
         updated_at AS modified_date
  FROM reviews
  WHERE id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND star_rating IS NOT NULL),
ratings(spelling, stars) AS (VALUES
  ('one', 1), ('1', 1), ('1 star', 1), ('1*', 1), ('*', 1),
  ('two', 2), ('2', 2), ('2 stars', 2), ('2*', 2), ('**', 2),
  ('three', 3), ('3', 3), ('3 stars', 3), ('3*', 3), ('***', 3),
  ('four', 4), ('4', 4), ('4 stars', 4), ('4*', 4), ('****', 4),
  ('five', 5), ('5', 5), ('5 stars', 5), ('5*', 5), ('*****', 5)),
review_batch AS (
  SELECT load, trim(review_id, ' ') AS review_id, customer_id, trim(product_id, ' ') AS product_id,
         CAST(r.stars AS INTEGER) AS star_rating, helpful_votes, total_votes, trim(marketplace, ' ') AS marketplace,
         lower(trim(verified_purchase, ' ')) IN ('yes', 'y', 'true', 't', '1', 'verified', 'purchased', 'confirmed')
           AS verified_purchase,
         trim(review_headline, ' ') AS review_headline, trim(review_body, ' ') AS review_body, modified_date
  FROM review_filled JOIN ratings r ON lower(trim(review_filled.star_rating, ' ')) = r.spelling),
kept AS (
  SELECT b.load, b.review_id, p.product_key, c.customer_key,
         CAST(strftime(b.modified_date, '%Y%m%d') AS BIGINT) AS date_key, b.star_rating, b.helpful_votes,
         b.total_votes, b.marketplace, b.verified_purchase, b.review_headline, b.review_body
  FROM review_batch b
  JOIN customers c ON c.customer_id = b.customer_id AND c.first_load <= b.load
  JOIN product_current p ON p.product_id = b.product_id AND p.cur_from <= b.load
                        AND (p.cur_to IS NULL OR b.load < p.cur_to)
  WHERE b.modified_date BETWEEN DATE '2000-01-01' AND DATE '2015-01-01'),
fact_offsets AS (
  SELECT load, coalesce(sum(n) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT load, count(*) AS n FROM kept GROUP BY load))
SELECT o.off + row_number() OVER (PARTITION BY k.load ORDER BY k.review_id) AS review_key, k.review_id, k.product_key,
       k.customer_key, k.date_key, k.star_rating, k.helpful_votes, k.total_votes, k.marketplace, k.verified_purchase,
       k.review_headline, k.review_body, k.load = max(k.load) OVER (PARTITION BY k.review_id) AS is_current
FROM kept k JOIN fact_offsets o ON o.load = k.load
