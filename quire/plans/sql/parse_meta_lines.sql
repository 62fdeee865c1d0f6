-- Every metadata export line with its status and typed product fields.
WITH l AS (
    SELECT line_no, line,
           CASE WHEN NOT regexp_matches(line, '[^\t-\r\x1c-\x20\x{85}\p{Z}]') THEN 'blank'
                WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN 'ok'
                ELSE 'malformed' END AS status
    FROM book_meta_lines
), ok AS (
    SELECT line_no, status, CASE WHEN status = 'ok' THEN line END AS doc FROM l
)
SELECT line_no, status,
       CASE WHEN json_type(doc, '$._id.$oid') = 'VARCHAR' THEN json_extract_string(doc, '$._id.$oid') END AS oid,
       CASE WHEN json_type(doc, '$.asin') = 'VARCHAR' THEN json_extract_string(doc, '$.asin') END AS asin,
       CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN json_extract_string(doc, '$.title') END AS title,
       CASE WHEN json_type(doc, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract_string(doc, '$.price') AS DOUBLE)
            WHEN json_type(doc, '$.price') = 'VARCHAR'
                 AND regexp_full_match(trim(json_extract_string(doc, '$.price'), ' '),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(json_extract_string(doc, '$.price'), ' ') AS DOUBLE) END AS price,
       TRY_CAST(json_extract(doc, '$.categories') AS VARCHAR[][]) AS categories,
       TRY_CAST(json_extract(doc, '$.related.also_bought') AS VARCHAR[]) AS also_bought
FROM ok
