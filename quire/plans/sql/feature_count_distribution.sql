-- Scored reviews per number of features.
WITH cleaned AS (
    SELECT row_number() OVER () AS uid, CAST(id AS VARCHAR) AS id, asin,
           CAST(review_rating AS VARCHAR) AS overall, coalesce(review_text, '') AS reviewText
    FROM historical_reviews
    WHERE id IS NOT NULL AND asin IS NOT NULL AND review_rating IS NOT NULL
), tokens AS (
    SELECT uid, unnest(regexp_extract_all(reviewText, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+')) AS term FROM cleaned
), tf AS (
    SELECT uid, term, count(*) AS tf FROM tokens GROUP BY uid, term
), vocab AS (
    SELECT term, term_count, doc_freq, row_number() OVER (ORDER BY term_count DESC, term) - 1 AS term_index,
           ln(((SELECT count(*) FROM cleaned) + 1.0) / (doc_freq + 1.0)) AS idf
    FROM (SELECT term, sum(tf) AS term_count, count(*) AS doc_freq FROM tf GROUP BY term)
    QUALIFY term_index < 1000
), weights AS (
    SELECT tf.uid, c.id, c.asin, c.overall, v.term_index, v.term, tf.tf, tf.tf * v.idf AS weight
    FROM tf JOIN vocab v USING (term) JOIN cleaned c USING (uid)
), scored AS (
    SELECT c.id, c.reviewText,
           CAST(count(w.term_index) AS INTEGER) AS feature_indices_size,
           coalesce(list(CAST(w.term_index AS INTEGER) ORDER BY w.term_index) FILTER (WHERE w.term_index IS NOT NULL), []) AS feature_indices,
           coalesce(list(w.term ORDER BY w.term_index) FILTER (WHERE w.term_index IS NOT NULL), []) AS feature_indices_words,
           coalesce(list(CAST(w.weight AS FLOAT) ORDER BY w.term_index) FILTER (WHERE w.term_index IS NOT NULL), []) AS feature_values,
           c.overall
    FROM cleaned c LEFT JOIN weights w USING (uid)
    GROUP BY c.uid, c.id, c.reviewText, c.overall
)
SELECT feature_indices_size AS feature_length, count(*) AS reviews FROM scored GROUP BY feature_indices_size
