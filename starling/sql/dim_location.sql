WITH batch AS (
  SELECT load, trim(location_id, ' ') AS location_id, trim(street_address, ' ') AS street_address,
         trim(city, ' ') AS city, trim(state, ' ') AS state, trim(country, ' ') AS country,
         lpad(CAST(zipcode AS VARCHAR), 6, '0') AS zipcode
  FROM (SELECT DISTINCT _ingested_at AS load, id AS location_id, street_address, city, state, country, zipcode
        FROM addresses
        WHERE id IS NOT NULL AND street_address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
          AND country IS NOT NULL AND zipcode IS NOT NULL)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load ORDER BY location_id) AS r,
         min(load) OVER (PARTITION BY location_id) AS first_load,
         max(load) OVER (PARTITION BY location_id) AS last_load
  FROM batch),
spent AS (
  SELECT l.load, coalesce(max(n.r), 0) AS m
  FROM (SELECT DISTINCT load FROM batch) l LEFT JOIN numbered n ON n.load = l.load AND n.load = n.first_load
  GROUP BY l.load),
offsets AS (
  SELECT load, coalesce(sum(m) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM spent),
keys AS (
  SELECT n.location_id, n.first_load, o.off + n.r AS location_key
  FROM numbered n JOIN offsets o ON o.load = n.load WHERE n.load = n.first_load)
SELECT k.location_key, n.location_id, n.street_address, n.city, n.state, n.country, n.zipcode
FROM numbered n JOIN keys k ON k.location_id = n.location_id
WHERE n.load = n.last_load
