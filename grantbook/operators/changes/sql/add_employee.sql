-- Partial: the receipt for hires, without the issued id.
WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN NOT EXISTS (FROM departments WHERE department_id = q.department_id)
                     THEN '-20001'
                WHEN coalesce(first_name, '') = '' OR coalesce(last_name, '') = '' THEN 'NOT_NULL'
                WHEN length(first_name) > 50 OR length(last_name) > 50 THEN 'VALUE_TOO_LARGE'
           END AS error_code
    FROM requests AS q
    WHERE operation = 'add_employee'
), done AS (
    SELECT request_id, department_id, 1 AS allow_access, request_ts AS created_at,
           concat('added new employee: ', first_name, ' ', last_name) AS details
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
