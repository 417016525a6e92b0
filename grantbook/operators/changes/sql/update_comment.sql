-- The receipt for edits of comments.
WITH judged AS (
    SELECT DISTINCT request_id, request_ts, comment_id, body,
           CASE WHEN stored.employee_id IS NULL THEN 'NO_DATA_FOUND'
                WHEN actor_id IS DISTINCT FROM stored.employee_id THEN '-20018'
                WHEN coalesce(body, '') = '' THEN 'NOT_NULL' END AS error_code
    FROM requests LEFT JOIN resource_comments AS stored USING (comment_id)
    WHERE operation = 'update_comment'
), done AS (
    SELECT request_id, comment_id, first_value(body) OVER latest AS final_text,
           first_value(request_ts) OVER latest AS final_updated_at
    FROM judged
    WHERE error_code IS NULL
    WINDOW latest AS (PARTITION BY comment_id ORDER BY request_id DESC)
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
