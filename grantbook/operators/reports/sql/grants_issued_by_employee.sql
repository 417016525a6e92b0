-- Grants made by each employee who names a department.
SELECT department_id, employee_id, concat(first_name, ' ', last_name) AS employee_name,
       (SELECT count(*) FROM resource_access WHERE granted_by = staff.employee_id)
           AS granted_access_count
FROM employees AS staff
WHERE department_id IS NOT NULL
ORDER BY department_id, granted_access_count DESC, employee_id
