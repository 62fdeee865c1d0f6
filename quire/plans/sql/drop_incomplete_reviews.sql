-- The cleaned reviews of the TF-IDF job.
WITH cleaned AS (
    SELECT CAST(id AS VARCHAR) AS id, asin, CAST(review_rating AS VARCHAR) AS overall,
           coalesce(review_text, '') AS reviewText
    FROM historical_reviews
    WHERE id IS NOT NULL AND asin IS NOT NULL AND review_rating IS NOT NULL
)
SELECT id, asin, overall, reviewText FROM cleaned
