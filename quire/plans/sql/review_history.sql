-- Every version of every review, with the time it was valid.
WITH base AS (
    SELECT id, asin, review_rating, review_text FROM historical_reviews
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY added_at DESC, asin NULLS FIRST, review_rating NULLS FIRST, review_text NULLS FIRST) = 1
), e AS (
    SELECT edit_id, any_value(review_id) AS id, any_value(action) AS action, any_value(asin) AS asin, any_value(review_rating) AS review_rating,
           any_value(review_text) AS review_text, any_value(changed_at) AS changed_at
    FROM review_edits GROUP BY edit_id
), f AS (
    SELECT * FROM e WHERE action IN ('insert', 'update', 'delete') AND NOT (action = 'insert' AND asin IS NULL)
), s AS (
    SELECT f.*, last(CASE WHEN action IN ('insert', 'delete') THEN action END IGNORE NULLS)
                    OVER (PARTITION BY id ORDER BY changed_at, edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reset,
           id IN (SELECT id FROM base) AS in_base
    FROM f
), timeline AS (
    SELECT id, NULL AS changed_at, -1 AS edit_id, 'insert' AS action, asin, review_rating, review_text FROM base
    UNION ALL
    SELECT id, changed_at, edit_id, action, asin, review_rating, review_text FROM s
    WHERE action = 'insert' OR coalesce(reset = 'insert', in_base)
), spans AS (
    SELECT *, lead(changed_at) OVER w AS valid_to,
           count(*) FILTER (action <> 'delete') OVER w AS version,
           count(*) FILTER (action = 'insert') OVER w AS book
    FROM timeline WINDOW w AS (PARTITION BY id ORDER BY changed_at NULLS FIRST, edit_id)
)
SELECT id, CAST(version AS INTEGER) AS version,
       first_value(asin) OVER (PARTITION BY id, book ORDER BY changed_at NULLS FIRST, edit_id) AS asin,
       review_rating, review_text, changed_at AS valid_from, valid_to
FROM spans QUALIFY action <> 'delete'
