-- Every foreign key value that names no row.
WITH pointers (table_name, column_name, row_id, missing_id, target) AS (
    SELECT 'departments', 'parent_id', department_id, parent_id, 'unit' FROM departments
    UNION ALL SELECT 'employees', 'department_id', employee_id, department_id, 'unit' FROM employees
    UNION ALL SELECT 'resources', 'owner_id', resource_id, owner_id, 'person' FROM resources
    UNION ALL SELECT 'resource_access', 'resource_id', access_id, resource_id, 'document'
        FROM resource_access
    UNION ALL SELECT 'resource_access', 'employee_id', access_id, employee_id, 'person'
        FROM resource_access
    UNION ALL SELECT 'resource_access', 'granted_by', access_id, granted_by, 'person'
        FROM resource_access
    UNION ALL SELECT 'access_restrictions', 'employee_id', restriction_id, employee_id, 'person'
        FROM access_restrictions
    UNION ALL SELECT 'access_restrictions', 'restricted_employee_id', restriction_id,
                     restricted_employee_id, 'person'
        FROM access_restrictions
    UNION ALL SELECT 'resource_versions', 'resource_id', version_id, resource_id, 'document'
        FROM resource_versions
    UNION ALL SELECT 'resource_versions', 'created_by', version_id, created_by, 'person'
        FROM resource_versions
    UNION ALL SELECT 'resource_terms', 'resource_id', link_id, resource_id, 'document'
        FROM resource_terms
    UNION ALL SELECT 'resource_terms', 'term_id', link_id, term_id, 'term ' || kind
        FROM resource_terms
    UNION ALL SELECT 'resource_terms', 'assigned_by', link_id, assigned_by, 'person'
        FROM resource_terms
    UNION ALL SELECT 'resource_comments', 'resource_id', comment_id, resource_id, 'document'
        FROM resource_comments
    UNION ALL SELECT 'resource_comments', 'employee_id', comment_id, employee_id, 'person'
        FROM resource_comments
    UNION ALL SELECT 'resource_files', 'resource_id', file_id, resource_id, 'document'
        FROM resource_files
    UNION ALL SELECT 'resource_files', 'uploaded_by', file_id, uploaded_by, 'person'
        FROM resource_files
    UNION ALL SELECT 'audit_logs', 'performed_by', log_id, performed_by, 'person' FROM audit_logs
), parents (missing_id, target) AS (
    SELECT department_id, 'unit' FROM departments
    UNION ALL SELECT employee_id, 'person' FROM employees
    UNION ALL SELECT resource_id, 'document' FROM resources
    UNION ALL SELECT term_id, 'term ' || kind FROM catalog_terms
)
SELECT table_name, column_name, row_id, missing_id
FROM pointers ANTI JOIN parents USING (missing_id, target)
WHERE missing_id IS NOT NULL
