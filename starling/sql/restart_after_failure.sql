-- uses: fact_review
SELECT * FROM fact_review
