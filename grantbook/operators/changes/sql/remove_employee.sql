-- The verdict on each request to remove an employee.
WITH calls AS (
    SELECT DISTINCT request_id, employee_id FROM requests WHERE operation = 'remove_employee'
), traces (id) AS (
    SELECT owner_id FROM resources
    UNION SELECT unnest([employee_id, granted_by]) FROM resource_access
    UNION SELECT unnest([employee_id, restricted_employee_id]) FROM access_restrictions
    UNION SELECT created_by FROM resource_versions
    UNION SELECT assigned_by FROM resource_terms
    UNION SELECT employee_id FROM resource_comments
    UNION SELECT uploaded_by FROM resource_files
    UNION SELECT performed_by FROM audit_logs
)
SELECT request_id, employee_id,
       CASE WHEN NOT EXISTS (FROM employees WHERE employee_id = q.employee_id) THEN '-20002'
            WHEN employee_id IN (SELECT manager_id FROM departments) THEN '-20003'
            WHEN employee_id IN (SELECT id FROM traces) THEN 'FK_CHILD_EXISTS'
            WHEN request_id > min(request_id) OVER (PARTITION BY employee_id) THEN '-20002'
       END AS error_code
FROM calls AS q
