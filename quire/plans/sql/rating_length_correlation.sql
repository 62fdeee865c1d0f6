-- Pearson's r of rating and text length over single reviews.
WITH pts AS (
    SELECT CAST(review_rating AS DOUBLE) AS x, CAST(length(review_text) AS DOUBLE) AS y
    FROM historical_reviews
    WHERE review_rating IS NOT NULL AND review_text IS NOT NULL AND review_text <> ''
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r
FROM pts
