-- Every department with its manager, if there is one.
SELECT unit.department_id, name, employee_id, first_name, last_name
FROM departments AS unit
LEFT JOIN employees ON employee_id = manager_id
