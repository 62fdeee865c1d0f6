-- The first failing check of every logged search call.
WITH r AS (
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
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason FROM c
