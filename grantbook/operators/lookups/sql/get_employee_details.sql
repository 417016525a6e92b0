-- A profile or a refusal for each profile lookup.
WITH asked AS (
    SELECT DISTINCT request_id, employee_id FROM requests WHERE operation = 'get_employee_details'
)
SELECT request_id, employee_id, '-20002' AS error_code
FROM asked ANTI JOIN employees USING (employee_id)
UNION ALL BY NAME
SELECT request_id, employee_id, first_name, last_name, allow_access, department_id,
       name AS department_name,
       (SELECT count(*) FROM resources WHERE owner_id = asked.employee_id) AS resources_count,
       (SELECT count(*) FROM resource_access WHERE employee_id = asked.employee_id)
           AS shared_access_count
FROM asked
JOIN employees USING (employee_id)
JOIN departments USING (department_id)
