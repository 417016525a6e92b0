-- Every employee's department after the valid transfers.
WITH moves AS (
    SELECT DISTINCT request_id, request_ts, employee_id, department_id AS destination
    FROM requests
    WHERE operation = 'update_employee'
      AND (department_id IS NULL OR department_id IN (SELECT department_id FROM departments))
)
SELECT employee_id,
       CASE WHEN request_id IS NULL THEN department_id ELSE destination END AS department_id,
       coalesce(request_ts, updated_at) AS updated_at,
       count(request_id) OVER (PARTITION BY employee_id) AS updates_applied
FROM employees LEFT JOIN moves USING (employee_id)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY request_id DESC) = 1
