-- The review extract with missing text as ''.
SELECT CAST(id AS VARCHAR) AS id, asin, CAST(review_rating AS VARCHAR) AS overall,
       coalesce(review_text, '') AS reviewText
FROM historical_reviews
