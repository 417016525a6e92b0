-- Directly loaded employees as prepared for the table, with their verdicts.
WITH calls AS (
    SELECT DISTINCT * FROM requests WHERE operation = 'insert_employee'
), prepared AS (
    SELECT request_id,
           coalesce(employee_id, count(*) FILTER (employee_id IS NULL) OVER in_turn + (
               SELECT coalesce(max(employee_id), 0)
               FROM (SELECT employee_id FROM employees UNION SELECT employee_id FROM calls)
           )) AS employee_id,
           nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, department_id,
           1 AS allow_access, request_ts AS created_at
    FROM calls
    WINDOW in_turn AS (ORDER BY request_id)
), checked AS (
    SELECT *,
           CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'NOT_NULL'
                WHEN length(first_name) > 50 OR length(last_name) > 50 THEN 'VALUE_TOO_LARGE'
                WHEN employee_id IN (SELECT employee_id FROM employees) THEN 'DUPLICATE_KEY'
           END AS fault,
           department_id IS NULL OR department_id IN (SELECT department_id FROM departments)
               AS has_parents
    FROM prepared
)
SELECT * EXCLUDE (fault, has_parents),
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN request_id > min(request_id) FILTER (fault IS NULL AND has_parents)
                              OVER (PARTITION BY employee_id) THEN 'DUPLICATE_KEY'
            WHEN NOT has_parents THEN 'FK_PARENT_MISSING' END AS error_code
FROM checked
