WITH landed AS (
  SELECT 'shoppers' AS table_name, _ingested_at, updated_at FROM shoppers
  UNION ALL SELECT 'addresses', _ingested_at, updated_at FROM addresses
  UNION ALL SELECT 'shopper_addresses', _ingested_at, updated_at FROM shopper_addresses
  UNION ALL SELECT 'phones', _ingested_at, updated_at FROM phones
  UNION ALL SELECT 'shopper_phones', _ingested_at, updated_at FROM shopper_phones
  UNION ALL SELECT 'categories', _ingested_at, updated_at FROM categories
  UNION ALL SELECT 'product_versions', _ingested_at, updated_at FROM product_versions
  UNION ALL SELECT 'product_categories', _ingested_at, updated_at FROM product_categories
  UNION ALL SELECT 'reviews', _ingested_at, updated_at FROM reviews),
loads AS (SELECT DISTINCT table_name, _ingested_at FROM landed),
marks AS (
  SELECT l.table_name, l._ingested_at,
         (SELECT max(h.updated_at) FROM landed h
           WHERE h.table_name = l.table_name AND h._ingested_at < l._ingested_at) AS w
  FROM loads l)
SELECT m.table_name, m._ingested_at AS ingested_at, count(*) AS rows,
       count(*) FILTER (WHERE m.w IS NOT NULL AND x.updated_at <= m.w) AS late_rows
FROM marks m JOIN landed x ON x.table_name = m.table_name AND x._ingested_at = m._ingested_at
GROUP BY m.table_name, m._ingested_at
