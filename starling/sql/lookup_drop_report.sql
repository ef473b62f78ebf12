WITH customer_first AS (SELECT id AS customer_id, min(_ingested_at) AS first_load FROM shoppers WHERE id IS NOT NULL
                        GROUP BY id),
product_loads AS (
  SELECT DISTINCT _ingested_at AS load, trim(product_id, ' ') AS product_id FROM product_versions
  WHERE product_id IS NOT NULL AND product_title IS NOT NULL AND currency IS NOT NULL AND price IS NOT NULL
    AND created_at IS NOT NULL AND updated_at IS NOT NULL),
product_first AS (SELECT product_id, min(load) AS first_load FROM product_loads GROUP BY product_id),
review_filled AS (
  SELECT DISTINCT _ingested_at AS load, id, customer_id, product_id, star_rating, coalesce(helpful_votes, 0),
         coalesce(total_votes, 0), coalesce(marketplace, 'Unknown'), coalesce(verified_purchase, 'N'),
         coalesce(review_headline, ''), coalesce(review_body, ''), updated_at AS modified_date
  FROM reviews
  WHERE id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND star_rating IS NOT NULL),
cleaned AS (
  SELECT load, customer_id, trim(product_id, ' ') AS product_id, modified_date FROM review_filled
  WHERE lower(trim(star_rating, ' ')) IN ('one', '1', '1 star', '1*', '*', 'two', '2', '2 stars', '2*', '**',
           'three', '3', '3 stars', '3*', '***', 'four', '4', '4 stars', '4*', '****',
           'five', '5', '5 stars', '5*', '*****')),
flags AS (
  SELECT c.load,
         NOT EXISTS (SELECT 1 FROM customer_first f WHERE f.customer_id = c.customer_id AND f.first_load <= c.load)
           AS no_customer,
         NOT EXISTS (SELECT 1 FROM product_first f WHERE f.product_id = c.product_id AND f.first_load <= c.load)
           AS no_product,
         c.modified_date IS NULL OR c.modified_date NOT BETWEEN DATE '2000-01-01' AND DATE '2015-01-01' AS no_date
  FROM cleaned c),
per AS (
  SELECT load, count(*) AS cleaned_rows, count(*) FILTER (WHERE no_customer) AS missing_customer,
         count(*) FILTER (WHERE no_product) AS missing_product, count(*) FILTER (WHERE no_date) AS missing_date,
         count(*) FILTER (WHERE NOT no_customer AND NOT no_product AND NOT no_date) AS kept_rows
  FROM flags GROUP BY load)
SELECT l.load AS ingested_at, coalesce(cleaned_rows, 0) AS cleaned_rows, coalesce(missing_customer, 0) AS missing_customer,
       coalesce(missing_product, 0) AS missing_product, coalesce(missing_date, 0) AS missing_date,
       coalesce(kept_rows, 0) AS kept_rows
FROM (SELECT DISTINCT _ingested_at AS load FROM reviews) l LEFT JOIN per ON per.load = l.load
