-- The review table after applying the edit log in (changed_at, edit_id) order per review.
WITH base AS (
    SELECT id, any_value(asin) AS asin, any_value(review_rating) AS review_rating,
           any_value(review_text) AS review_text
    FROM (SELECT DISTINCT id, asin, review_rating, review_text FROM historical_reviews) GROUP BY id
), e AS (
    SELECT DISTINCT edit_id, review_id, action, asin, review_rating, review_text, changed_at FROM review_edits
    WHERE action IN ('insert', 'update', 'delete') AND NOT (action = 'insert' AND asin IS NULL)
), r AS (
    SELECT *, max(CASE WHEN action <> 'update' THEN (changed_at, edit_id) END) OVER (PARTITION BY review_id) AS last_reset
    FROM e
), t AS (
    SELECT * FROM r WHERE last_reset IS NULL OR (changed_at, edit_id) >= last_reset
), s AS (
    SELECT review_id AS id,
           arg_max(action, (changed_at, edit_id)) FILTER (WHERE action <> 'update') AS reset_action,
           arg_max(asin, (changed_at, edit_id)) FILTER (WHERE action <> 'update') AS reset_asin,
           arg_max(review_rating, (changed_at, edit_id)) FILTER (WHERE action <> 'update') AS reset_rating,
           arg_max(review_text, (changed_at, edit_id)) FILTER (WHERE action <> 'update') AS reset_text,
           max(changed_at) FILTER (WHERE action <> 'update') AS reset_at,
           count(*) FILTER (WHERE action = 'update') AS updates,
           arg_max(review_rating, (changed_at, edit_id)) FILTER (WHERE action = 'update') AS upd_rating,
           arg_max(review_text, (changed_at, edit_id)) FILTER (WHERE action = 'update') AS upd_text,
           arg_max(changed_at, (changed_at, edit_id)) FILTER (WHERE action = 'update') AS upd_at
    FROM t GROUP BY review_id
), m AS (
    SELECT coalesce(b.id, s.id) AS id, b.id IS NOT NULL AS in_base, b.asin AS base_asin,
           b.review_rating AS base_rating, b.review_text AS base_text, s.*
    FROM base b FULL OUTER JOIN s ON b.id = s.id
)
SELECT id,
       CASE WHEN reset_action IS NOT NULL THEN reset_asin ELSE base_asin END AS asin,
       CASE WHEN coalesce(updates, 0) > 0 THEN upd_rating WHEN reset_action IS NOT NULL THEN reset_rating ELSE base_rating END AS review_rating,
       CASE WHEN coalesce(updates, 0) > 0 THEN upd_text WHEN reset_action IS NOT NULL THEN reset_text ELSE base_text END AS review_text,
       CASE WHEN coalesce(updates, 0) > 0 THEN upd_at WHEN reset_action IS NOT NULL THEN reset_at END AS last_changed_at
FROM m
WHERE CASE WHEN reset_action IS NOT NULL THEN reset_action = 'insert' ELSE in_base END
