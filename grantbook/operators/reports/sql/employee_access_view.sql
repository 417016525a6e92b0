-- Grants held by each member of a department.
WITH held AS (
    SELECT employee_id, count(*) AS total, count(*) FILTER (is_manager_granted = 1) AS by_manager
    FROM resource_access
    GROUP BY ALL
)
SELECT employee_id, concat(first_name, ' ', last_name) AS employee_name, name AS department,
       coalesce(total, 0) AS access_count, coalesce(by_manager, 0) AS manager_granted_count
FROM employees
JOIN departments USING (department_id)
LEFT JOIN held USING (employee_id)
ORDER BY access_count DESC, employee_id
