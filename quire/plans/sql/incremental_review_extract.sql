-- The review extract of every row added up to 2017-01-01 00:00 UTC.
SELECT CAST(id AS VARCHAR) AS id, asin, CAST(review_rating AS VARCHAR) AS overall, review_text AS reviewText
FROM historical_reviews WHERE added_at <= TIMESTAMPTZ '2017-01-01 00:00:00+00'
