-- Per-product review figures and sentiment mix.
WITH s AS (
    SELECT asin, review_rating, review_text, CASE WHEN TRY_CAST(CAST(review_rating AS VARCHAR) AS DOUBLE) IS NULL OR isnan(TRY_CAST(CAST(review_rating AS VARCHAR) AS DOUBLE)) THEN NULL
            WHEN CAST(review_rating AS DOUBLE) >= 3.5 THEN 'positive'
            WHEN CAST(review_rating AS DOUBLE) <= 2.5 THEN 'negative' ELSE 'neutral' END AS sentiment
    FROM historical_reviews WHERE asin IS NOT NULL
)
SELECT asin, count(*) AS reviews, count(review_rating) AS rated, avg(review_rating) AS mean_rating,
       avg(length(nullif(review_text, ''))) AS mean_length,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM s GROUP BY asin
