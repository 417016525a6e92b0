WITH RECURSIVE leavers AS (
    SELECT employee_id AS leaver_id, department_id FROM employees
    WHERE employee_id IN (SELECT employee_id FROM requests WHERE operation = 'remove_employee')
),
walk(leaver_id, department_id, visited) AS (
    SELECT leaver_id, department_id, [department_id] FROM leavers
    UNION ALL
    SELECT leaver_id, parent_id, list_append(visited, parent_id)
    FROM walk JOIN departments USING (department_id)
    WHERE NOT list_contains(visited, parent_id)
),
successors AS (
    SELECT leaver_id, arg_min(manager_id, len(visited)) AS successor_id
    FROM walk JOIN departments USING (department_id)
    WHERE manager_id IN (SELECT employee_id FROM employees EXCEPT SELECT leaver_id FROM leavers)
    GROUP BY leaver_id
),
held(table_name, row_id, leaver_id) AS (
    SELECT 'resources', resource_id, owner_id FROM resources
    UNION ALL
    SELECT 'departments', department_id, manager_id FROM departments
)
SELECT table_name, row_id, leaver_id,
    if(successor_id IS NULL, 'stranded', 'handed_over') AS action, successor_id
FROM held JOIN leavers USING (leaver_id) LEFT JOIN successors USING (leaver_id)
UNION ALL
SELECT 'resource_access', access_id, leaver_id, 'revoked', NULL
FROM resource_access JOIN leavers ON employee_id = leaver_id
UNION ALL
SELECT 'employees', leaver_id, leaver_id, 'closed', NULL FROM leavers
