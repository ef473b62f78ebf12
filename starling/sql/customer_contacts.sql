WITH live_shoppers AS (
  SELECT id FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC) AS rk
                  FROM shoppers) WHERE rk = 1 AND NOT _is_deleted),
live_links AS (
  SELECT customer_id, phone_id FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC) AS rk
                  FROM shopper_phones) WHERE rk = 1 AND NOT _is_deleted),
live_phones AS (
  SELECT id, trim(phone_number, ' ') AS phone_number FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC) AS rk
                  FROM phones) WHERE rk = 1 AND NOT _is_deleted),
live_places AS (
  SELECT customer_id, location_id FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC) AS rk
                  FROM shopper_addresses) WHERE rk = 1 AND NOT _is_deleted),
numbers AS (
  SELECT l.customer_id, list_sort(list(DISTINCT p.phone_number)) AS phone_numbers
  FROM live_links l JOIN live_phones p ON p.id = l.phone_id WHERE p.phone_number IS NOT NULL GROUP BY l.customer_id),
places AS (SELECT customer_id, count(DISTINCT location_id) AS location_count FROM live_places GROUP BY customer_id)
SELECT s.id AS customer_id, coalesce(n.phone_numbers, []::VARCHAR[]) AS phone_numbers,
       coalesce(p.location_count, 0) AS location_count
FROM live_shoppers s LEFT JOIN numbers n ON n.customer_id = s.id LEFT JOIN places p ON p.customer_id = s.id
