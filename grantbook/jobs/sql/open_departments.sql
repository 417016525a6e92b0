-- Partial: what each request to open a department added, without the issued ids.
WITH judged AS (
    SELECT DISTINCT request_id,
           CASE WHEN department_id IS NOT NULL
                     AND department_id NOT IN (SELECT department_id FROM departments) THEN '-20014'
                WHEN coalesce(name, '') = '' THEN 'NOT_NULL'
                WHEN length(name) > 100 THEN 'VALUE_TOO_LARGE' END AS department_error,
           CASE WHEN coalesce(first_name, '') = '' OR coalesce(last_name, '') = '' THEN 'NOT_NULL'
                WHEN length(first_name) > 50 OR length(last_name) > 50 THEN 'VALUE_TOO_LARGE'
           END AS hire_fault
    FROM requests
    WHERE operation = 'open_department'
)
SELECT request_id, department_error,
       CASE WHEN department_error IS NULL THEN hire_fault END AS employee_error,
       CASE WHEN department_error IS NOT NULL THEN 0 WHEN hire_fault IS NOT NULL THEN 1 ELSE 2 END
           AS rows_added
FROM judged
