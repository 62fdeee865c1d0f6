-- First failing check of every distinct edit event.
WITH e AS (
    SELECT edit_id, count(*) AS copies, any_value(review_id) AS review_id, any_value(action) AS action,
           any_value(asin) AS asin, any_value(changed_at) AS changed_at
    FROM review_edits GROUP BY edit_id
), f AS (
    SELECT *, action IN ('insert', 'update', 'delete') AND NOT (action = 'insert' AND asin IS NULL) AS applicable
    FROM e
), s AS (
    SELECT f.*,
           last(CASE WHEN applicable AND action IN ('insert', 'delete') THEN action END IGNORE NULLS)
               OVER (PARTITION BY review_id ORDER BY changed_at, edit_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_reset,
           EXISTS (SELECT 1 FROM historical_reviews h WHERE h.id = f.review_id) AS in_base
    FROM f
)
SELECT edit_id, copies,
       CASE WHEN action IS NULL OR action NOT IN ('insert', 'update', 'delete') THEN 'bad_action'
            WHEN action = 'insert' AND asin IS NULL THEN 'missing_asin'
            WHEN action IN ('update', 'delete')
                 AND NOT (CASE WHEN prior_reset IS NOT NULL THEN prior_reset = 'insert' ELSE in_base END)
            THEN 'no_target' END AS reason
FROM s
