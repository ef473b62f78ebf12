-- uses: fact_review dim_product dim_date
SELECT product_id, verified_reviews, unverified_reviews, verified_avg, unverified_avg,
       verified_avg - unverified_avg AS rating_gap
FROM (SELECT p.product_id, count(*) FILTER (WHERE f.verified_purchase) AS verified_reviews,
             count(*) FILTER (WHERE NOT f.verified_purchase) AS unverified_reviews,
             avg(f.star_rating) FILTER (WHERE f.verified_purchase) AS verified_avg,
             avg(f.star_rating) FILTER (WHERE NOT f.verified_purchase) AS unverified_avg
      FROM fact_review f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_product p ON p.product_key = f.product_key
      WHERE f.is_current GROUP BY p.product_id)
WHERE verified_reviews > 0 AND unverified_reviews > 0
