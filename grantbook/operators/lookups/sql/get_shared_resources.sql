-- The documents granted to each employee asked about, or a refusal.
WITH asked AS (
    SELECT min(request_id) AS request_id, employee_id
    FROM requests
    WHERE operation = 'get_shared_resources'
    GROUP BY employee_id
), documents AS (
    SELECT resource_id, title, concat(first_name, ' ', last_name) AS owner_name
    FROM resources
    JOIN employees ON employee_id = owner_id
)
SELECT request_id, employee_id, 0::BIGINT AS position, '-20002' AS error_code
FROM asked ANTI JOIN employees USING (employee_id)
UNION ALL BY NAME
SELECT request_id, employee_id,
       row_number() OVER (PARTITION BY employee_id ORDER BY granted_at DESC NULLS FIRST, access_id)
           AS position,
       resource_id, title, owner_name, granted_at, is_manager_granted
FROM asked SEMI JOIN employees USING (employee_id)
JOIN resource_access USING (employee_id)
JOIN documents USING (resource_id)
