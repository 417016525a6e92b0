-- Partial: the receipt for new departments, without the issued id.
WITH judged AS (
    SELECT DISTINCT *, operation = 'add_child_department' AS is_child,
           CASE WHEN operation = 'add_child_department'
                     AND NOT EXISTS (FROM departments WHERE department_id = q.department_id)
                     THEN '-20014'
                WHEN coalesce(name, '') = '' THEN 'NOT_NULL'
                WHEN length(name) > 100 THEN 'VALUE_TOO_LARGE' END AS error_code
    FROM requests AS q
    WHERE operation IN ('add_department', 'add_child_department')
), done AS (
    SELECT request_id, manager_id, CASE WHEN is_child THEN department_id END AS parent_id,
           CASE WHEN is_child
                THEN concat('added child department: ', name, ' to parent ', department_id)
                ELSE concat('added new department: ', name) END AS details
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
