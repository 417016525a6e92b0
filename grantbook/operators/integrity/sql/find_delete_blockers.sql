-- The rows that point to each employee, document or category that is up for deletion.
WITH doomed (parent_table, parent_id) AS (
    SELECT 'employees', employee_id FROM requests WHERE operation = 'remove_employee'
    UNION SELECT 'resources', resource_id FROM requests WHERE operation = 'remove_resource'
    UNION SELECT 'catalog_terms', category_id FROM requests WHERE operation = 'delete_category'
), pointers (parent_table, parent_id, child_table, child_column) AS (
    SELECT 'employees', owner_id, 'resources', 'owner_id' FROM resources
    UNION ALL SELECT 'employees', employee_id, 'resource_access', 'employee_id' FROM resource_access
    UNION ALL SELECT 'employees', granted_by, 'resource_access', 'granted_by' FROM resource_access
    UNION ALL SELECT 'employees', employee_id, 'access_restrictions', 'employee_id'
        FROM access_restrictions
    UNION ALL SELECT 'employees', restricted_employee_id, 'access_restrictions',
                     'restricted_employee_id'
        FROM access_restrictions
    UNION ALL SELECT 'employees', created_by, 'resource_versions', 'created_by'
        FROM resource_versions
    UNION ALL SELECT 'employees', assigned_by, 'resource_terms', 'assigned_by' FROM resource_terms
    UNION ALL SELECT 'employees', employee_id, 'resource_comments', 'employee_id'
        FROM resource_comments
    UNION ALL SELECT 'employees', uploaded_by, 'resource_files', 'uploaded_by' FROM resource_files
    UNION ALL SELECT 'employees', performed_by, 'audit_logs', 'performed_by' FROM audit_logs
    UNION ALL SELECT 'resources', resource_id, 'resource_access', 'resource_id' FROM resource_access
    UNION ALL SELECT 'resources', resource_id, 'resource_versions', 'resource_id'
        FROM resource_versions
    UNION ALL SELECT 'resources', resource_id, 'resource_terms', 'resource_id' FROM resource_terms
    UNION ALL SELECT 'resources', resource_id, 'resource_comments', 'resource_id'
        FROM resource_comments
    UNION ALL SELECT 'resources', resource_id, 'resource_files', 'resource_id' FROM resource_files
    UNION ALL SELECT 'catalog_terms', term_id, 'resource_terms', 'term_id'
        FROM resource_terms WHERE kind = 'category'
)
SELECT parent_table, parent_id, child_table, child_column, count(*) AS child_rows
FROM doomed
JOIN pointers USING (parent_table, parent_id)
GROUP BY ALL
