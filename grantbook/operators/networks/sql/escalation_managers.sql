-- The nearest manager up the tree who exists and is not the employee.
WITH RECURSIVE walks (department_id, reached, visited) AS (
    SELECT department_id, department_id, [department_id] FROM departments
    UNION ALL
    SELECT walks.department_id, parent_id, list_append(visited, parent_id)
    FROM walks
    JOIN departments ON departments.department_id = reached
    WHERE NOT list_contains(visited, parent_id)
), routes AS (
    SELECT employee_id, manager_id, reached AS managing_department_id,
           (len(visited) - 1)::INT AS levels_up
    FROM employees
    JOIN walks USING (department_id)
    JOIN departments ON departments.department_id = reached
    WHERE manager_id <> employee_id AND manager_id IN (SELECT employee_id FROM employees)
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY len(visited)) = 1
)
SELECT employee_id, manager_id, managing_department_id, levels_up
FROM employees LEFT JOIN routes USING (employee_id)
