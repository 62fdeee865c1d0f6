-- Size figures of the review corpus.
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
per AS (SELECT uid, sum(tf) AS tokens FROM tf GROUP BY uid),
feat AS (SELECT uid, count(*) AS features FROM weights GROUP BY uid)
SELECT (SELECT count(*) FROM historical_reviews) AS extract_rows,
       count(*) AS cleaned_reviews,
       count(*) FILTER (WHERE per.tokens IS NULL) AS empty_reviews,
       CAST(coalesce(sum(per.tokens), 0) AS BIGINT) AS tokens,
       (SELECT count(DISTINCT term) FROM tf) AS distinct_terms,
       count(*) FILTER (WHERE feat.features IS NULL) AS no_features,
       CAST(coalesce(sum(feat.features), 0) AS BIGINT) AS weights
FROM cleaned c LEFT JOIN per USING (uid) LEFT JOIN feat USING (uid)
