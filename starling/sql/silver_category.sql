WITH kept AS (
  SELECT DISTINCT id AS category_id, category_name FROM categories
  WHERE id IS NOT NULL AND category_name IS NOT NULL)
SELECT category_id,
       CASE WHEN trim(category_name, ' ') IN ('Apparel', 'Automotive', 'Baby', 'Beauty', 'Books', 'Camera',
            'Digital_Ebook_Purchase', 'Electronics', 'Furniture', 'Grocery', 'Health & Personal Care',
            'Major Appliances', 'Mobile_Apps', 'Mobile_Electronics', 'Musical Instruments', 'Office Products', 'Other',
            'Outdoors', 'Personal_Care_Appliances', 'Pet Products', 'Shoes', 'Sports', 'Tools', 'Toys', 'Video Games',
            'Watches', 'Wireless')
            THEN trim(category_name, ' ') ELSE 'Other' END AS category_name
FROM kept
