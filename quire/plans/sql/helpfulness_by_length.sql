-- Per text-length band of non-empty texts: reviews, voted reviews and the helpful share of votes.
WITH r AS (
    SELECT length(review_text) AS n, helpful_votes, total_votes
    FROM historical_reviews WHERE review_text IS NOT NULL AND review_text <> ''
)
SELECT CASE WHEN n < 100 THEN '[0,100)' WHEN n < 500 THEN '[100,500)' WHEN n < 2000 THEN '[500,2000)'
            ELSE '[2000,inf)' END AS band,
       count(*) AS reviews, count(*) FILTER (WHERE total_votes > 0) AS voted_reviews,
       CASE WHEN sum(total_votes) > 0 THEN sum(helpful_votes) / sum(total_votes) END AS helpful_share
FROM r GROUP BY 1
