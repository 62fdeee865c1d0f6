-- The four-column review extract, as staged.
SELECT CAST(id AS VARCHAR) AS id, asin, CAST(review_rating AS VARCHAR) AS overall, review_text AS reviewText
FROM historical_reviews
