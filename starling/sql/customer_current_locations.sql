-- uses: bridge_customer_location dim_customer dim_location
SELECT c.customer_id, l.location_id, l.city, l.state, l.country, l.zipcode, b.valid_from
FROM bridge_customer_location b JOIN dim_customer c ON c.customer_key = b.customer_key
JOIN dim_location l ON l.location_key = b.location_key
WHERE b.is_current
