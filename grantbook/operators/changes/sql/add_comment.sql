-- Partial: the receipt for new comments, without the issued id.
WITH allowed (resource_id, employee_id) AS (
    SELECT resource_id, owner_id FROM resources
    UNION SELECT resource_id, employee_id FROM resource_access
), judged AS (
    SELECT DISTINCT *,
           CASE WHEN NOT EXISTS (
                    FROM allowed WHERE resource_id = q.resource_id AND employee_id = q.actor_id
                ) THEN '-20017'
                WHEN coalesce(body, '') = '' THEN 'NOT_NULL' END AS error_code
    FROM requests AS q
    WHERE operation = 'add_comment'
), done AS (
    SELECT request_id, body AS comment_text, request_ts AS created_at,
           concat('added comment to resource ', resource_id) AS details
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
