WITH kept AS (
  SELECT DISTINCT id AS location_id, street_address, city, state, country, zipcode
  FROM addresses
  WHERE id IS NOT NULL AND street_address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
    AND country IS NOT NULL AND zipcode IS NOT NULL)
SELECT trim(location_id, ' ') AS location_id, trim(street_address, ' ') AS street_address, trim(city, ' ') AS city,
       trim(state, ' ') AS state, trim(country, ' ') AS country, lpad(CAST(zipcode AS VARCHAR), 6, '0') AS zipcode
FROM kept
