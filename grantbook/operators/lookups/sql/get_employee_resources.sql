-- The documents owned by each employee asked about, or a refusal.
WITH asked AS (
    SELECT min(request_id) AS request_id, employee_id
    FROM requests
    WHERE operation = 'get_employee_resources'
    GROUP BY employee_id
)
SELECT request_id, employee_id, 0::BIGINT AS position, '-20002' AS error_code
FROM asked ANTI JOIN employees USING (employee_id)
UNION ALL BY NAME
SELECT request_id, employee_id,
       row_number() OVER (
           PARTITION BY employee_id ORDER BY created_at DESC NULLS FIRST, resource_id
       ) AS position,
       resource_id, title, created_at
FROM asked SEMI JOIN employees USING (employee_id)
JOIN resources ON owner_id = employee_id
