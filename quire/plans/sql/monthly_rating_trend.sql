-- Per UTC month of the review day: reviews, rated reviews, mean rating and positive share.
SELECT date_trunc('month', review_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS month,
       count(*) AS reviews, count(review_rating) AS rated, avg(review_rating) AS mean_rating,
       count(*) FILTER (WHERE review_rating >= 3.5) / count(review_rating) AS positive_share
FROM historical_reviews WHERE review_time IS NOT NULL
GROUP BY 1
