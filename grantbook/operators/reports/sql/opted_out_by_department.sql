-- Employees who refuse grants, counted and listed by department name.
SELECT name AS department, count(*) AS restricted_employees_count,
       string_agg(concat(first_name, ' ', last_name), ', ' ORDER BY last_name, employee_id)
           AS employees_list
FROM departments
JOIN employees USING (department_id)
WHERE allow_access = 0
GROUP BY ALL
ORDER BY restricted_employees_count DESC, department
