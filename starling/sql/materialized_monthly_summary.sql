-- uses: monthly_category_ratings
SELECT * FROM monthly_category_ratings
