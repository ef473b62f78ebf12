WITH kept AS (
  SELECT DISTINCT id AS customer_location_id, customer_id, location_id, created_at AS source_created_at,
         updated_at AS source_updated_at
  FROM shopper_addresses
  WHERE id IS NOT NULL AND customer_id IS NOT NULL AND location_id IS NOT NULL AND created_at IS NOT NULL
    AND updated_at IS NOT NULL)
SELECT customer_location_id, customer_id, trim(location_id, ' ') AS location_id, source_created_at, source_updated_at
FROM kept
