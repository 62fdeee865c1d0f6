-- Per reviewer: reviews, products, mean rating, helpfulness votes, first and last review.
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT asin) AS products, avg(review_rating) AS mean_rating,
       CAST(coalesce(sum(helpful_votes), 0) AS BIGINT) AS helpful_votes,
       CAST(coalesce(sum(total_votes), 0) AS BIGINT) AS total_votes,
       CASE WHEN sum(total_votes) > 0 THEN sum(helpful_votes) / sum(total_votes) END AS helpful_share,
       min(review_time) AS first_review, max(review_time) AS last_review
FROM historical_reviews WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
