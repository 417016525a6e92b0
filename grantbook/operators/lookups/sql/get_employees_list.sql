-- Every member of a department.
SELECT employee_id, first_name, last_name, name AS department
FROM departments
JOIN employees USING (department_id)
