-- Grants held by each member of a department, once all have arrived.
SELECT employee_id, concat(first_name, ' ', last_name) AS employee_name, name AS department,
       count(access_id) AS access_count,
       count(*) FILTER (is_manager_granted = 1) AS manager_granted_count,
       max(granted_at) AS last_granted_at
FROM departments
JOIN employees USING (department_id)
LEFT JOIN resource_access USING (employee_id)
GROUP BY ALL
