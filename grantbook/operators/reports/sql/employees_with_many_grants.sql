-- Employees who name a department and hold more than three grants.
WITH counted AS (
    SELECT department_id, employee_id, concat(first_name, ' ', last_name) AS employee_name,
           (SELECT count(*) FROM resource_access WHERE employee_id = staff.employee_id)
               AS access_count
    FROM employees AS staff
)
SELECT * FROM counted
WHERE department_id IS NOT NULL AND access_count > 3
ORDER BY department_id, access_count DESC, employee_id
