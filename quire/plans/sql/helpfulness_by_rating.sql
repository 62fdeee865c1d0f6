-- Per rating text: reviews, voted reviews and the helpful share of votes.
SELECT CAST(review_rating AS VARCHAR) AS overall, count(*) AS reviews,
       count(*) FILTER (WHERE total_votes > 0) AS voted_reviews,
       CASE WHEN sum(total_votes) > 0 THEN sum(helpful_votes) / sum(total_votes) END AS helpful_share
FROM historical_reviews GROUP BY CAST(review_rating AS VARCHAR)
