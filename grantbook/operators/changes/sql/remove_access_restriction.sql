-- The receipt for removals of restrictions.
WITH calls AS (
    SELECT DISTINCT request_id, restriction_id, actor_id
    FROM requests
    WHERE operation = 'remove_access_restriction'
), judged AS (
    SELECT *,
           CASE WHEN employee_id IS NULL THEN 'NO_DATA_FOUND'
                WHEN request_id > min(request_id) FILTER (actor_id = employee_id)
                                  OVER (PARTITION BY restriction_id) THEN 'NO_DATA_FOUND'
                WHEN actor_id IS DISTINCT FROM employee_id THEN '-20013' END AS error_code
    FROM calls LEFT JOIN access_restrictions USING (restriction_id)
), done AS (
    SELECT request_id, restriction_id, employee_id, restricted_employee_id
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
