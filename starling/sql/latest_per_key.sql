SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC) AS rk
  FROM reviews)
WHERE rk = 1
