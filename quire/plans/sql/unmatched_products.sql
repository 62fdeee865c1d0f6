-- Products on only one side of the length-price join.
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
),
r AS (SELECT asin, count(*) AS reviews FROM historical_reviews WHERE asin IS NOT NULL GROUP BY asin),
d AS (SELECT asin, count(*) AS documents FROM prices WHERE asin IS NOT NULL GROUP BY asin)
SELECT coalesce(r.asin, d.asin) AS asin,
       CASE WHEN d.asin IS NULL THEN 'reviews_only' ELSE 'meta_only' END AS side,
       coalesce(r.reviews, 0) AS reviews, coalesce(d.documents, 0) AS documents
FROM r FULL OUTER JOIN d ON r.asin = d.asin
WHERE r.asin IS NULL OR d.asin IS NULL
