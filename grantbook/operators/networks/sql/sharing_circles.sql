-- Connected groups of employees who have granted each other access.
WITH RECURSIVE edges (a, b) AS (
    SELECT DISTINCT granted_by, employee_id
    FROM resource_access SEMI JOIN employees USING (employee_id)
), partners AS (
    SELECT a, b FROM edges INTERSECT SELECT b, a FROM edges
), labels (employee_id, circle_id) USING KEY (employee_id) AS (
    SELECT employee_id, employee_id FROM employees
    UNION ALL
    SELECT b, min(labels.circle_id)
    FROM labels
    JOIN partners ON a = labels.employee_id
    JOIN recurring.labels AS known ON known.employee_id = b AND labels.circle_id < known.circle_id
    GROUP BY b
)
SELECT employee_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size,
       count(DISTINCT department_id) OVER (PARTITION BY circle_id) AS circle_departments
FROM employees JOIN labels USING (employee_id)
