-- uses: fact_review dim_product bridge_product_category dim_category
WITH cats AS (
  SELECT DISTINCT p.product_id, c.category_name
  FROM bridge_product_category b JOIN dim_category c ON c.category_key = b.category_key
  JOIN dim_product p ON p.product_key = b.product_key),
rated AS (
  SELECT c.category_name, f.review_key, f.star_rating < 3 AS low,
         lower(replace(coalesce(f.review_headline, '') || chr(10) || coalesce(f.review_body, ''), '<br />', ' ')) AS said
  FROM fact_review f JOIN dim_product p ON p.product_key = f.product_key JOIN cats c ON c.product_id = p.product_id
  WHERE f.is_current AND f.star_rating <> 3),
sizes AS (SELECT category_name, count(*) FILTER (WHERE low) AS low, count(*) FILTER (WHERE NOT low) AS high FROM rated GROUP BY ALL),
words AS (SELECT category_name, low, unnest(list_distinct(regexp_extract_all(said, '[\p{L}\p{M}]+'))) AS word FROM rated),
counts AS (
  SELECT category_name, word, count(*) FILTER (WHERE low) AS low_reviews, count(*) FILTER (WHERE NOT low) AS high_reviews
  FROM words GROUP BY ALL),
scored AS (
  SELECT c.*, c.low_reviews * s.high - c.high_reviews * s.low AS score
  FROM counts c JOIN sizes s ON s.category_name = c.category_name WHERE s.high > 0)
SELECT category_name, rank::INT AS rank, word, low_reviews, high_reviews
FROM (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0)
WHERE rank <= 20
