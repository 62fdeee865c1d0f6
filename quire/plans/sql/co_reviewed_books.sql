-- For each book, the 10 others with the largest share of common reviewers.
WITH pairs AS (
    SELECT DISTINCT reviewer_id, asin FROM historical_reviews WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL
), sizes AS (
    SELECT asin, count(*) AS n FROM pairs GROUP BY asin
), shared AS (
    SELECT a.asin, b.asin AS other_asin, count(*) AS shared
    FROM pairs a JOIN pairs b ON a.reviewer_id = b.reviewer_id AND a.asin <> b.asin GROUP BY ALL
), scored AS (
    SELECT s.*, s.shared / (a.n + b.n - s.shared) AS similarity
    FROM shared s JOIN sizes a ON a.asin = s.asin JOIN sizes b ON b.asin = s.other_asin
)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, shared DESC, other_asin) AS INTEGER) AS rank,
       other_asin, shared, similarity
FROM scored QUALIFY rank <= 10
