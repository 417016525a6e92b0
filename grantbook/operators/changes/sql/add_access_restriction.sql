-- Partial: the receipt for new restrictions, without the issued id.
WITH calls AS (
    SELECT DISTINCT * FROM requests WHERE operation = 'add_access_restriction'
), judged AS (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM employees WHERE employee_id = q.employee_id)
                     OR NOT EXISTS (FROM employees WHERE employee_id = q.target_id) THEN '-20002'
                WHEN EXISTS (
                    FROM access_restrictions
                    WHERE employee_id = q.employee_id AND restricted_employee_id = q.target_id
                ) THEN '-20012'
                WHEN request_id > min(request_id) OVER (PARTITION BY employee_id, target_id)
                     THEN '-20012' END AS error_code
    FROM calls AS q
), done AS (
    SELECT request_id, employee_id, target_id AS restricted_employee_id, request_ts AS created_at,
           concat('added restriction for employee ', target_id) AS details
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
