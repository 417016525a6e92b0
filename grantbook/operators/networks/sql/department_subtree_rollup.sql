-- Totals for each department together with all those below it.
WITH RECURSIVE branches (top_id, department_id) AS (
    SELECT department_id, department_id FROM departments
    UNION
    SELECT top_id, child.department_id
    FROM branches
    JOIN departments AS child ON child.parent_id = branches.department_id
), staff AS (
    SELECT top_id, employee_id, allow_access FROM branches JOIN employees USING (department_id)
), owned AS (
    SELECT top_id, resource_id FROM staff JOIN resources ON owner_id = employee_id
), held AS (
    SELECT top_id FROM staff JOIN resource_access USING (employee_id)
), leaving AS (
    SELECT top_id
    FROM owned JOIN resource_access USING (resource_id)
    ANTI JOIN staff USING (top_id, employee_id)
)
SELECT department_id,
       (SELECT count(*) FROM branches WHERE top_id = d.department_id) AS department_count,
       (SELECT count(*) FROM staff WHERE top_id = d.department_id) AS headcount,
       (SELECT count(*) FROM staff WHERE top_id = d.department_id AND allow_access = 0)
           AS opted_out,
       (SELECT count(*) FROM owned WHERE top_id = d.department_id) AS resources_owned,
       (SELECT count(*) FROM held WHERE top_id = d.department_id) AS grants_held,
       (SELECT count(*) FROM leaving WHERE top_id = d.department_id) AS grants_leaving
FROM departments AS d
