-- Every logged search call answered: validity, number of matches, ids on the requested page.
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
    SELECT c.uid, c.id, c.reviewText,
           CAST(count(w.term_index) AS INTEGER) AS feature_indices_size,
           coalesce(list(CAST(w.term_index AS INTEGER) ORDER BY w.term_index) FILTER (WHERE w.term_index IS NOT NULL), []) AS feature_indices,
           coalesce(list(w.term ORDER BY w.term_index) FILTER (WHERE w.term_index IS NOT NULL), []) AS feature_indices_words,
           coalesce(list(CAST(w.weight AS FLOAT) ORDER BY w.term_index) FILTER (WHERE w.term_index IS NOT NULL), []) AS feature_values,
           c.overall
    FROM cleaned c LEFT JOIN weights w USING (uid)
    GROUP BY c.uid, c.id, c.reviewText, c.overall
), r AS (
    SELECT request_id, filter, page_num, page_size,
           CASE filter WHEN 'reviewId' THEN review_id WHEN 'reviewText' THEN review_text
                       WHEN 'featureLength' THEN feature_length END AS value
    FROM search_requests
), c AS (
    SELECT request_id,
           CASE WHEN filter IS NOT NULL AND filter NOT IN ('reviewId', 'reviewText', 'featureLength') THEN 'bad_filter'
                WHEN NOT (coalesce(regexp_full_match(page_num, '[0-9]+'), false) AND ltrim(page_num, '0') <> ''
                          AND coalesce(regexp_full_match(page_size, '[0-9]+'), false) AND ltrim(page_size, '0') <> '')
                     THEN 'bad_page'
                WHEN filter IS NOT NULL AND (value IS NULL OR value = '') THEN 'missing_value'
                WHEN filter = 'featureLength' AND NOT regexp_full_match(value, '[0-9]+') THEN 'bad_value'
           END AS reason
    FROM r
),
calls AS (
    SELECT s.request_id, s.filter, s.review_id, s.review_text, s.feature_length,
           TRY_CAST(s.page_num AS BIGINT) AS pn, TRY_CAST(s.page_size AS BIGINT) AS ps
    FROM search_requests s JOIN c USING (request_id) WHERE c.reason IS NULL
), m AS (
    SELECT k.request_id, x.id, x.uid, k.pn, k.ps
    FROM calls k JOIN scored x ON
        k.filter IS NULL
        OR (k.filter = 'reviewId' AND x.id = k.review_id)
        OR (k.filter = 'reviewText' AND contains(x.reviewText, k.review_text))
        OR (k.filter = 'featureLength' AND x.feature_indices_size = TRY_CAST(k.feature_length AS BIGINT))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY TRY_CAST(id AS BIGINT) NULLS LAST, id, uid) AS rn FROM m
), answers AS (
    SELECT k.request_id, count(r.rn) AS total_count,
           coalesce(list(r.id ORDER BY r.rn) FILTER (
               WHERE k.pn IS NOT NULL AND CASE WHEN k.ps IS NULL THEN k.pn = 1
                     ELSE r.rn > (CAST(k.pn AS HUGEINT) - 1) * k.ps AND r.rn <= CAST(k.pn AS HUGEINT) * k.ps END), []) AS page_ids
    FROM calls k LEFT JOIN ranked r USING (request_id)
    GROUP BY k.request_id
)
SELECT c.request_id, CASE WHEN c.reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, a.total_count, a.page_ids
FROM c LEFT JOIN answers a USING (request_id)
