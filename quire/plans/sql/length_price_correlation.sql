-- Pearson's r of product mean review length and price, and the number of points.
WITH docs AS (
    SELECT line_no, line FROM book_meta_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), prices AS (
    SELECT CASE WHEN json_type(line, '$.asin') = 'VARCHAR' THEN json_extract_string(line, '$.asin') END AS asin,
           CASE WHEN json_type(line, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(line, '$.price') AS DOUBLE)
                WHEN json_type(line, '$.price') = 'VARCHAR'
                     AND regexp_full_match(trim(json_extract_string(line, '$.price'), ' '),
                                           '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(json_extract_string(line, '$.price'), ' ') AS DOUBLE) END AS price
    FROM docs
), lengths AS (
    SELECT asin, avg(length(nullif(review_text, ''))) AS avg_review_length
    FROM historical_reviews GROUP BY asin
), points AS (
    SELECT l.asin, l.avg_review_length, p.price
    FROM lengths l JOIN prices p ON l.asin = p.asin
    WHERE l.avg_review_length IS NOT NULL AND p.price IS NOT NULL
)
SELECT CASE WHEN count(*) >= 2 AND var_pop(avg_review_length) > 0 AND var_pop(price) > 0
        THEN covar_pop(avg_review_length, price) / (stddev_pop(avg_review_length) * stddev_pop(price)) END AS pearsonCoefficient, count(*) AS totalCount FROM points
