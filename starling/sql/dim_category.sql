WITH batch AS (
  SELECT load, category_id,
         CASE WHEN trim(category_name, ' ') IN ('Apparel', 'Automotive', 'Baby', 'Beauty', 'Books', 'Camera',
              'Digital_Ebook_Purchase', 'Electronics', 'Furniture', 'Grocery', 'Health & Personal Care',
              'Major Appliances', 'Mobile_Apps', 'Mobile_Electronics', 'Musical Instruments', 'Office Products', 'Other',
              'Outdoors', 'Personal_Care_Appliances', 'Pet Products', 'Shoes', 'Sports', 'Tools', 'Toys', 'Video Games',
              'Watches', 'Wireless')
              THEN trim(category_name, ' ') ELSE 'Other' END AS category_name
  FROM (SELECT DISTINCT _ingested_at AS load, id AS category_id, category_name FROM categories
        WHERE id IS NOT NULL AND category_name IS NOT NULL)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load ORDER BY category_id) AS r,
         min(load) OVER (PARTITION BY category_id) AS first_load,
         max(load) OVER (PARTITION BY category_id) AS last_load
  FROM batch),
spent AS (
  SELECT l.load, coalesce(max(n.r), 0) AS m
  FROM (SELECT DISTINCT load FROM batch) l LEFT JOIN numbered n ON n.load = l.load AND n.load = n.first_load
  GROUP BY l.load),
offsets AS (
  SELECT load, coalesce(sum(m) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM spent),
keys AS (
  SELECT n.category_id, n.first_load, o.off + n.r AS category_key
  FROM numbered n JOIN offsets o ON o.load = n.load WHERE n.load = n.first_load)
SELECT k.category_key, n.category_id, n.category_name
FROM numbered n JOIN keys k ON k.category_id = n.category_id
WHERE n.load = n.last_load
