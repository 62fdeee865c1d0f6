-- Every distinct review row with its copy count and the checks it fails.
WITH d AS (
    SELECT id, asin, review_rating, review_text, summary, reviewer_id, reviewer_name,
           helpful_votes, total_votes, review_time, added_at, count(*) AS copies
    FROM historical_reviews GROUP BY ALL
), v AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS variants FROM d
)
SELECT id, copies,
       list_filter([
           CASE WHEN asin IS NULL THEN 'asin_missing' END,
           CASE WHEN review_rating IS NULL THEN 'rating_missing' END,
           CASE WHEN review_rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END,
           CASE WHEN review_text IS NULL OR NOT regexp_matches(review_text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]')
                THEN 'text_missing' END,
           CASE WHEN variants > 1 THEN 'id_conflict' END], lambda x: x IS NOT NULL) AS reasons
FROM v
