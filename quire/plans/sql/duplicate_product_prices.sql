-- Products listed in two or more metadata documents.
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
)
SELECT asin, count(*) AS documents, count(price) AS priced, count(DISTINCT price) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price
FROM prices WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 2
