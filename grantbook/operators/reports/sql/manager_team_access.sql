-- Grants held in each manager's team, with namesakes merged.
WITH staff AS (
    SELECT *, (SELECT count(*) FROM resource_access WHERE employee_id = person.employee_id) AS held
    FROM employees AS person
)
SELECT name AS department, concat(boss.first_name, ' ', boss.last_name) AS manager_name,
       concat(staff.first_name, ' ', staff.last_name) AS employee_name,
       sum(held)::BIGINT AS access_count
FROM staff
JOIN departments USING (department_id)
JOIN employees AS boss ON boss.employee_id = manager_id
GROUP BY name, boss.first_name, boss.last_name, staff.first_name, staff.last_name
ORDER BY department, access_count DESC, manager_name, employee_name
