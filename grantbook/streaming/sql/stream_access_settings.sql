-- Every employee's opt-out flag, once all changes have arrived.
WITH latest AS (
    SELECT employee_id, request_id, request_ts,
           CASE WHEN operation = 'update_access_setting' THEN flag WHEN flag = 1 THEN 0 ELSE 1 END
               AS chosen
    FROM requests
    WHERE (operation = 'update_access_setting' AND coalesce(flag, 0) BETWEEN -9 AND 9)
       OR (operation = 'restrict_access' AND target_id IS NULL)
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY request_id DESC) = 1
)
SELECT employee_id, CASE WHEN request_id IS NULL THEN allow_access ELSE chosen END AS allow_access,
       coalesce(request_ts, updated_at) AS updated_at, request_id AS last_request_id
FROM employees LEFT JOIN latest USING (employee_id)
