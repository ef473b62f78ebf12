SELECT id, CAST(customer_id AS VARCHAR) AS customer_id, product_id, star_rating,
       CAST(helpful_votes AS VARCHAR) AS helpful_votes, CAST(total_votes AS VARCHAR) AS total_votes, marketplace,
       verified_purchase, review_headline, review_body, strftime(created_at, '%Y-%m-%d') AS created_at,
       strftime(updated_at, '%Y-%m-%d') AS updated_at
FROM reviews
