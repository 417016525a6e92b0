-- The number of rows and the total of each of the seven access reports.
WITH staff AS (
    SELECT person.*, name AS department, manager_id,
           (SELECT count(*) FROM resource_access WHERE employee_id = person.employee_id) AS held,
           (SELECT count(*) FROM resource_access WHERE granted_by = person.employee_id) AS made
    FROM employees AS person LEFT JOIN departments USING (department_id)
    WHERE person.department_id IS NOT NULL
), members AS (
    SELECT * FROM staff WHERE department IS NOT NULL
), lines (report, counted) AS (
    SELECT 'employee_access_view', held FROM members
    UNION ALL SELECT 'resource_access_view', count(access_id)
        FROM resources JOIN members ON employee_id = owner_id
        LEFT JOIN resource_access USING (resource_id)
        GROUP BY resource_id
    UNION ALL SELECT 'grants_issued_by_employee', made FROM staff
    UNION ALL SELECT 'cross_department_grants', count(*)
        FROM resource_access JOIN members USING (employee_id)
        JOIN staff ON staff.employee_id = granted_by
        WHERE staff.department_id <> members.department_id
        GROUP BY staff.department_id, members.department
    UNION ALL SELECT 'employees_with_many_grants', held FROM staff WHERE held > 3
    UNION ALL SELECT 'opted_out_by_department', count(*)
        FROM members WHERE allow_access = 0 GROUP BY department
    UNION ALL SELECT 'manager_team_access', sum(held)
        FROM members JOIN employees AS boss ON boss.employee_id = manager_id
        GROUP BY department, boss.first_name, boss.last_name, members.first_name, members.last_name
), reports AS (
    SELECT unnest([
        'employee_access_view', 'resource_access_view', 'grants_issued_by_employee',
        'cross_department_grants', 'employees_with_many_grants', 'opted_out_by_department',
        'manager_team_access'
    ]) AS report
)
SELECT report, count(counted) AS row_count, coalesce(sum(counted), 0)::BIGINT AS total
FROM reports LEFT JOIN lines USING (report)
GROUP BY ALL
