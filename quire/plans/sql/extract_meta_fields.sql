-- asin and price text of every metadata document.
WITH docs AS (
    SELECT line FROM book_meta_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT CASE WHEN json_type(line, '$.asin') = 'VARCHAR' THEN json_extract_string(line, '$.asin') END AS asin,
       CASE WHEN json_type(line, '$.price') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CASE WHEN json_type(line, '$.price') = 'VARCHAR' THEN json_extract_string(line, '$.price')
                      ELSE CAST(CAST(json_extract_string(line, '$.price') AS DOUBLE) AS VARCHAR) END END AS price
FROM docs
