-- The receipt for changes of the opt-out flag.
WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN NOT EXISTS (FROM employees WHERE employee_id = q.employee_id) THEN '-20002'
                WHEN flag NOT BETWEEN -9 AND 9 THEN 'VALUE_TOO_LARGE' END AS error_code
    FROM requests AS q
    WHERE operation = 'update_access_setting'
), done AS (
    SELECT request_id, concat('access setting updated to: ', flag) AS details,
           first_value(flag) OVER latest AS final_allow_access,
           first_value(request_ts) OVER latest AS final_updated_at
    FROM judged
    WHERE error_code IS NULL
    WINDOW latest AS (PARTITION BY employee_id ORDER BY request_id DESC)
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
