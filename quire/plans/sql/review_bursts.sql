-- Runs of three or more reviews of one book, each at most a day after the one before.
WITH r AS (
    SELECT DISTINCT asin, id, review_rating, added_at FROM historical_reviews WHERE asin IS NOT NULL AND added_at IS NOT NULL
), marked AS (
    SELECT *, coalesce(added_at - lag(added_at) OVER w > INTERVAL 24 HOURS, true)::INTEGER AS starts FROM r
    WINDOW w AS (PARTITION BY asin ORDER BY added_at, id, review_rating)
), runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY asin ORDER BY added_at, id, review_rating ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT asin, min(added_at) AS burst_start, max(added_at) AS burst_end, count(*) AS reviews, avg(review_rating) AS mean_rating
FROM runs GROUP BY asin, run HAVING count(*) >= 3
