-- Partial: the receipt for new documents, without the issued id.
WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN NOT EXISTS (FROM employees WHERE employee_id = q.owner_id) THEN '-20002'
                WHEN coalesce(title, '') = '' THEN 'NOT_NULL'
                WHEN length(title) > 255 THEN 'VALUE_TOO_LARGE' END AS error_code
    FROM requests AS q
    WHERE operation = 'add_resource'
), done AS (
    SELECT request_id, owner_id, request_ts AS created_at,
           concat('added new resource: ', title) AS details
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
