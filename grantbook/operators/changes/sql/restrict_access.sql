-- The receipt for switching restrictions on and off.
WITH judged AS (
    SELECT DISTINCT request_id, q.employee_id, target_id, coalesce(flag = 1, false) AS wanted,
           EXISTS (
               FROM access_restrictions
               WHERE employee_id = q.employee_id AND restricted_employee_id = q.target_id
           ) AS stored,
           CASE WHEN person.employee_id IS NULL THEN '-20030'
                WHEN target_id NOT IN (SELECT employee_id FROM employees) THEN '-20031'
                WHEN target_id = unit.manager_id THEN '-20032' END AS error_code
    FROM requests AS q
    LEFT JOIN employees AS person ON person.employee_id = q.employee_id
    LEFT JOIN departments AS unit ON unit.department_id = person.department_id
    WHERE operation = 'restrict_access'
), done AS (
    SELECT request_id,
           CASE WHEN target_id IS NULL AND wanted THEN 'opted_out'
                WHEN target_id IS NULL THEN 'opted_in'
                WHEN wanted = coalesce(lead(wanted) OVER backwards, stored) THEN 'unchanged'
                WHEN wanted THEN 'added'
                ELSE 'lifted' END AS effect,
           first_value(wanted) OVER backwards AS finally_restricted
    FROM judged
    WHERE error_code IS NULL
    WINDOW backwards AS (PARTITION BY employee_id, target_id ORDER BY request_id DESC)
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
