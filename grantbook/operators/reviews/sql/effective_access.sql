-- Every existing employee who owns an existing document or holds a grant on it.
WITH pairs (resource_id, employee_id) AS (
    SELECT resource_id, owner_id FROM resources
    UNION SELECT resource_id, employee_id FROM resource_access
)
SELECT resource_id, employee_id, employee_id = owner_id AS is_owner,
       count(access_id) AS grant_count, min(granted_at) AS first_granted_at,
       count(*) FILTER (is_manager_granted = 1) > 0 AS manager_granted
FROM pairs
JOIN resources USING (resource_id)
JOIN employees USING (employee_id)
LEFT JOIN resource_access USING (resource_id, employee_id)
GROUP BY ALL
