WITH counts AS (
  SELECT count(*) FILTER (WHERE star_rating IS NOT NULL AND NOT coalesce(
             regexp_full_match(trim(star_rating, ' '), '[+-]?[0-9]+')
             AND TRY_CAST(trim(star_rating, ' ') AS INTEGER) IS NOT NULL, false)) AS bad_rating,
         count(*) FILTER (WHERE verified_purchase IS NOT NULL AND lower(trim(verified_purchase, ' ')) NOT IN
             ('t', 'true', 'y', 'yes', '1', 'f', 'false', 'n', 'no', '0')) AS bad_flag
  FROM reviews)
SELECT column_name, expected_type, actual_type, status, invalid_values FROM (VALUES
  ('id', 'STRING', 'STRING', 'ok', 0),
  ('customer_id', 'BIGINT', 'BIGINT', 'ok', 0),
  ('product_id', 'STRING', 'STRING', 'ok', 0),
  ('helpful_votes', 'INT', 'INT', 'ok', 0),
  ('total_votes', 'INT', 'INT', 'ok', 0),
  ('marketplace', 'STRING', 'STRING', 'ok', 0),
  ('review_headline', 'STRING', 'STRING', 'ok', 0),
  ('review_body', 'STRING', 'STRING', 'ok', 0),
  ('created_at', 'DATE', 'DATE', 'ok', 0),
  ('updated_at', 'DATE', 'DATE', 'ok', 0),
  ('_ingested_at', NULL, 'TIMESTAMP', 'unexpected', NULL),
  ('_batch_id', NULL, 'STRING', 'unexpected', NULL),
  ('_is_deleted', NULL, 'BOOLEAN', 'unexpected', NULL)) AS fixed(column_name, expected_type, actual_type, status,
                                                                 invalid_values)
UNION ALL SELECT 'star_rating', 'INT', 'STRING', 'type_mismatch', bad_rating FROM counts
UNION ALL SELECT 'verified_purchase', 'BOOLEAN', 'STRING', 'type_mismatch', bad_flag FROM counts
