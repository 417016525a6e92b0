-- Grants on each document whose owner belongs to a department.
WITH shared AS (
    SELECT resource_id, count(*) AS total, count(*) FILTER (is_manager_granted = 1) AS by_manager
    FROM resource_access
    GROUP BY ALL
)
SELECT resource_id, title AS resource_title, concat(first_name, ' ', last_name) AS owner_name,
       name AS owner_department, coalesce(total, 0) AS access_count,
       coalesce(by_manager, 0) AS manager_granted_count
FROM resources
JOIN employees ON employee_id = owner_id
JOIN departments USING (department_id)
LEFT JOIN shared USING (resource_id)
ORDER BY access_count DESC, resource_id
