WITH customer_batch AS (SELECT DISTINCT _ingested_at AS load, id AS customer_id FROM shoppers WHERE id IS NOT NULL),
customer_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load ORDER BY customer_id) AS r,
         min(load) OVER (PARTITION BY customer_id) AS first_load FROM customer_batch),
customer_offsets AS (
  SELECT load, coalesce(sum(m) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT l.load, coalesce(max(n.r), 0) AS m FROM (SELECT DISTINCT load FROM customer_batch) l
        LEFT JOIN customer_numbered n ON n.load = l.load AND n.load = n.first_load GROUP BY l.load)),
customers AS (
  SELECT n.customer_id, n.first_load, o.off + n.r AS customer_key
  FROM customer_numbered n JOIN customer_offsets o ON o.load = n.load WHERE n.load = n.first_load),
location_batch AS (
  SELECT DISTINCT _ingested_at AS load, trim(id, ' ') AS location_id FROM (
    SELECT DISTINCT _ingested_at, id, street_address, city, state, country, zipcode FROM addresses
    WHERE id IS NOT NULL AND street_address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
      AND country IS NOT NULL AND zipcode IS NOT NULL)),
location_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load ORDER BY location_id) AS r,
         min(load) OVER (PARTITION BY location_id) AS first_load FROM location_batch),
location_offsets AS (
  SELECT load, coalesce(sum(m) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT l.load, coalesce(max(n.r), 0) AS m FROM (SELECT DISTINCT load FROM location_batch) l
        LEFT JOIN location_numbered n ON n.load = l.load AND n.load = n.first_load GROUP BY l.load)),
locations AS (
  SELECT n.location_id, n.first_load, o.off + n.r AS location_key
  FROM location_numbered n JOIN location_offsets o ON o.load = n.load WHERE n.load = n.first_load),
links AS (
  SELECT DISTINCT _ingested_at AS load, id AS customer_location_id, customer_id, trim(location_id, ' ') AS location_id,
         created_at AS source_created_at, updated_at AS source_updated_at
  FROM (SELECT DISTINCT * FROM shopper_addresses
        WHERE id IS NOT NULL AND customer_id IS NOT NULL AND location_id IS NOT NULL AND created_at IS NOT NULL
          AND updated_at IS NOT NULL)),
keyed AS (
  SELECT l.load, l.customer_location_id, loc.location_key, c.customer_key, l.source_created_at, l.source_updated_at
  FROM links l
  JOIN customers c ON c.customer_id = l.customer_id AND c.first_load <= l.load
  JOIN locations loc ON loc.location_id = l.location_id AND loc.first_load <= l.load),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load ORDER BY customer_location_id, source_updated_at, location_key,
                                 customer_key, source_created_at) AS r
  FROM keyed),
offsets AS (
  SELECT load, coalesce(sum(n) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT load, count(*) AS n FROM keyed GROUP BY load))
SELECT o.off + n.r AS customer_location_key, n.customer_location_id, n.location_key, n.customer_key,
       n.source_updated_at AS valid_from, lead(n.source_updated_at) OVER w AS valid_to,
       lead(n.load) OVER w IS NULL AS is_current
FROM numbered n JOIN offsets o ON o.load = n.load
WINDOW w AS (PARTITION BY n.customer_location_id ORDER BY n.load, n.source_updated_at, n.location_key, n.customer_key,
             n.source_created_at)
