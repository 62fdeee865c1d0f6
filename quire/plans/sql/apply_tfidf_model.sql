-- Reviews added from 2016-01-01 scored with the vocabulary and idf fitted on earlier reviews.
WITH cleaned AS (
    SELECT row_number() OVER () AS uid, CAST(id AS VARCHAR) AS id, CAST(review_rating AS VARCHAR) AS overall,
           coalesce(review_text, '') AS reviewText, added_at < TIMESTAMPTZ '2016-01-01 00:00:00+00' AS older
    FROM historical_reviews
    WHERE id IS NOT NULL AND asin IS NOT NULL AND review_rating IS NOT NULL
), tokens AS (
    SELECT uid, older, unnest(regexp_extract_all(reviewText, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+')) AS term FROM cleaned
), tf AS (
    SELECT uid, older, term, count(*) AS tf FROM tokens GROUP BY uid, older, term
), vocab AS (
    SELECT term, row_number() OVER (ORDER BY term_count DESC, term) - 1 AS term_index,
           ln(((SELECT count(*) FROM cleaned WHERE older) + 1.0) / (doc_freq + 1.0)) AS idf
    FROM (SELECT term, sum(tf) AS term_count, count(*) AS doc_freq FROM tf WHERE older GROUP BY term)
    QUALIFY term_index < 1000
), weights AS (
    SELECT tf.uid, v.term_index, v.term, tf.tf * v.idf AS weight FROM tf JOIN vocab v USING (term) WHERE NOT tf.older
)
SELECT c.id, c.reviewText,
       CAST(count(w.term_index) AS INTEGER) AS feature_indices_size,
       coalesce(list(CAST(w.term_index AS INTEGER) ORDER BY w.term_index) FILTER (WHERE w.term_index IS NOT NULL), []) AS feature_indices,
       coalesce(list(w.term ORDER BY w.term_index) FILTER (WHERE w.term_index IS NOT NULL), []) AS feature_indices_words,
       coalesce(list(CAST(w.weight AS FLOAT) ORDER BY w.term_index) FILTER (WHERE w.term_index IS NOT NULL), []) AS feature_values,
       c.overall
FROM cleaned c LEFT JOIN weights w USING (uid)
WHERE NOT c.older
GROUP BY c.uid, c.id, c.reviewText, c.overall
