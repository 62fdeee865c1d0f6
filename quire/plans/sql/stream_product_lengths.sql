-- Per product seen: non-empty texts and their mean length.
SELECT asin, count(length(nullif(review_text, ''))) AS reviews, avg(length(nullif(review_text, ''))) AS avg_review_length
FROM historical_reviews WHERE asin IS NOT NULL GROUP BY asin
