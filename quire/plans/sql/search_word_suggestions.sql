-- The five best known spellings for each word of the logged phrase searches, comparing all words with all.
WITH known AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(review_text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+')) AS word FROM historical_reviews
          WHERE id IS NOT NULL AND asin IS NOT NULL AND review_rating IS NOT NULL)
    GROUP BY word
), searched AS (
    SELECT DISTINCT unnest(regexp_extract_all(review_text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+')) AS word
    FROM search_requests WHERE filter = 'reviewText'
), compared AS (
    SELECT s.word, k.word AS suggestion, levenshtein(lower(s.word), lower(k.word)) AS distance, k.occurrences
    FROM searched s LEFT JOIN known o ON o.word = s.word
    JOIN known k ON k.word <> s.word AND k.occurrences >= 10 * coalesce(o.occurrences, 0)
)
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY distance, occurrences DESC, suggestion))::INTEGER AS rank,
       suggestion, distance::INTEGER AS distance, occurrences
FROM compared WHERE distance <= 2 AND 2 * distance < length(word) QUALIFY rank <= 5
