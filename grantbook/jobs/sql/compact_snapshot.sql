-- The number of rows in each stored table.
SELECT 'departments' AS table_name, count(*) AS rows_written FROM departments
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'resources', count(*) FROM resources
UNION ALL SELECT 'resource_access', count(*) FROM resource_access
UNION ALL SELECT 'access_restrictions', count(*) FROM access_restrictions
UNION ALL SELECT 'resource_versions', count(*) FROM resource_versions
UNION ALL SELECT 'catalog_terms', count(*) FROM catalog_terms
UNION ALL SELECT 'resource_terms', count(*) FROM resource_terms
UNION ALL SELECT 'resource_comments', count(*) FROM resource_comments
UNION ALL SELECT 'resource_files', count(*) FROM resource_files
UNION ALL SELECT 'audit_logs', count(*) FROM audit_logs
