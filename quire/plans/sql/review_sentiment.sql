-- Rating-based sentiment of every review row.
SELECT id, CAST(review_rating AS VARCHAR) AS overall, CASE WHEN TRY_CAST(CAST(review_rating AS VARCHAR) AS DOUBLE) IS NULL OR isnan(TRY_CAST(CAST(review_rating AS VARCHAR) AS DOUBLE)) THEN NULL
            WHEN CAST(review_rating AS DOUBLE) >= 3.5 THEN 'positive'
            WHEN CAST(review_rating AS DOUBLE) <= 2.5 THEN 'negative' ELSE 'neutral' END AS sentiment FROM historical_reviews
