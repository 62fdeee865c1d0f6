-- Whitespace tokens of every cleaned review.
WITH cleaned AS (
    SELECT CAST(id AS VARCHAR) AS id, coalesce(review_text, '') AS reviewText
    FROM historical_reviews
    WHERE id IS NOT NULL AND asin IS NOT NULL AND review_rating IS NOT NULL
)
SELECT id, regexp_extract_all(reviewText, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+') AS tokens FROM cleaned
