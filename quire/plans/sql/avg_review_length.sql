-- Mean non-empty review length per product; NULL asin is one group.
WITH lengths AS (
    SELECT asin, avg(length(nullif(review_text, ''))) AS avg_review_length
    FROM historical_reviews GROUP BY asin
)
SELECT asin, avg_review_length FROM lengths
