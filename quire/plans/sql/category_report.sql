-- Books, reviews, mean figures and the length-price correlation of every category.
WITH l AS (
    SELECT line_no, line,
           CASE WHEN NOT regexp_matches(line, '[^\t-\r\x1c-\x20\x{85}\p{Z}]') THEN 'blank'
                WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN 'ok'
                ELSE 'malformed' END AS status
    FROM book_meta_lines
), ok AS (
    SELECT line_no, status, CASE WHEN status = 'ok' THEN line END AS doc FROM l
), products AS (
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
), listed AS (
    SELECT DISTINCT line_no, asin, price, unnest(flatten(categories)) AS category FROM products WHERE status = 'ok' AND asin IS NOT NULL
), reviews AS (
    SELECT asin, count(*) AS n, sum(review_rating) AS stars, count(review_rating) AS rated,
           sum(length(nullif(review_text, ''))) AS chars, count(nullif(review_text, '')) AS texts
    FROM historical_reviews GROUP BY asin
), books AS (
    SELECT category, count(*) AS books, coalesce(sum(n), 0) AS reviews, sum(stars) / sum(rated) AS mean_rating, sum(chars) / sum(texts) AS mean_length
    FROM (SELECT DISTINCT category, asin FROM listed WHERE category IS NOT NULL) LEFT JOIN reviews USING (asin) GROUP BY category
), prices AS (
    SELECT category, avg(price) AS mean_price,
           CASE WHEN regr_count(price, chars / texts) >= 2 AND regr_sxx(price, chars / texts) > 0 AND regr_syy(price, chars / texts) > 0
                THEN corr(price, chars / texts) END AS length_price_r
    FROM listed LEFT JOIN reviews USING (asin) WHERE category IS NOT NULL GROUP BY category
)
SELECT category, books, CAST(reviews AS BIGINT) AS reviews, mean_rating, mean_length, mean_price, length_price_r FROM books JOIN prices USING (category)
