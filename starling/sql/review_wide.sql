-- uses: fact_review dim_product dim_date dim_customer bridge_product_category dim_category bridge_customer_location dim_location
WITH cats AS (
  SELECT p.product_id, list_sort(list(DISTINCT c.category_name)) AS categories
  FROM bridge_product_category b JOIN dim_category c ON c.category_key = b.category_key
  JOIN dim_product p ON p.product_key = b.product_key GROUP BY p.product_id),
cities AS (
  SELECT b.customer_key, list_sort(list(DISTINCT l.city)) AS cities
  FROM bridge_customer_location b JOIN dim_location l ON l.location_key = b.location_key
  WHERE b.is_current GROUP BY b.customer_key)
SELECT f.review_key, f.review_id, d.full_date, f.star_rating, f.helpful_votes, f.verified_purchase, c.customer_id,
       c.name AS customer_name, c.sex, p.product_id, p.product_title, p.price,
       coalesce(cats.categories, []::VARCHAR[]) AS categories, coalesce(cities.cities, []::VARCHAR[]) AS cities
FROM fact_review f JOIN dim_date d ON d.date_key = f.date_key
LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
LEFT JOIN dim_product p ON p.product_key = f.product_key
LEFT JOIN cats ON cats.product_id = p.product_id
LEFT JOIN cities ON cities.customer_key = f.customer_key
WHERE f.is_current
