-- The 10 terms with the largest total TF-IDF weight per asin.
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
),
totals AS (SELECT asin, term, sum(weight) AS total_weight, count(*) AS reviews FROM weights GROUP BY asin, term),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY total_weight DESC, term) AS rank FROM totals)
SELECT asin, CAST(rank AS INTEGER) AS rank, term, total_weight, reviews FROM ranked WHERE rank <= 10
