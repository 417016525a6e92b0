-- How many rows of each table survive the limits and the cascade of foreign keys.
WITH RECURSIVE bad_units (id) AS (
    SELECT department_id FROM departments
    WHERE length(name) > 100 OR parent_id NOT IN (SELECT department_id FROM departments)
    UNION
    SELECT department_id FROM departments JOIN bad_units ON parent_id = id
), units AS (
    SELECT department_id FROM departments EXCEPT SELECT id FROM bad_units
), people AS (
    SELECT employee_id FROM employees
    WHERE length(first_name) <= 50 AND length(last_name) <= 50
      AND coalesce(allow_access, 0) BETWEEN -9 AND 9
      AND (department_id IS NULL OR department_id IN (FROM units))
), papers AS (
    SELECT resource_id FROM resources WHERE length(title) <= 255 AND owner_id IN (FROM people)
), terms AS (
    SELECT term_id, kind FROM catalog_terms
    WHERE length(name) <= CASE kind WHEN 'tag' THEN 50 ELSE 100 END
      AND coalesce(length(description), 0) <= 500
), judged (table_name, id, sound) AS (
    SELECT 'departments', department_id, department_id IN (FROM units) FROM departments
    UNION ALL SELECT 'employees', employee_id, employee_id IN (FROM people) FROM employees
    UNION ALL SELECT 'resources', resource_id, resource_id IN (FROM papers) FROM resources
    UNION ALL SELECT 'resource_access', access_id,
        resource_id IN (FROM papers) AND employee_id IN (FROM people)
        AND granted_by IN (FROM people) AND coalesce(is_manager_granted, 0) BETWEEN -9 AND 9
        FROM resource_access
    UNION ALL SELECT 'access_restrictions', restriction_id,
        employee_id IN (FROM people) AND restricted_employee_id IN (FROM people)
        FROM access_restrictions
    UNION ALL SELECT 'resource_versions', version_id,
        resource_id IN (FROM papers) AND created_by IN (FROM people) AND length(title) <= 255
        FROM resource_versions
    UNION ALL SELECT 'catalog_terms', term_id, term_id IN (SELECT term_id FROM terms)
        FROM catalog_terms
    UNION ALL SELECT 'resource_terms', link_id,
        resource_id IN (FROM papers) AND assigned_by IN (FROM people)
        AND EXISTS (FROM terms WHERE term_id = link.term_id AND kind = link.kind)
        FROM resource_terms AS link
    UNION ALL SELECT 'resource_comments', comment_id,
        resource_id IN (FROM papers) AND employee_id IN (FROM people)
        FROM resource_comments
    UNION ALL SELECT 'resource_files', file_id,
        resource_id IN (FROM papers) AND uploaded_by IN (FROM people)
        AND length(file_name) <= 255 AND coalesce(length(file_type), 0) <= 100
        FROM resource_files
    UNION ALL SELECT 'audit_logs', log_id,
        (performed_by IS NULL OR performed_by IN (FROM people)) AND length(action_type) <= 50
        AND length(entity_type) <= 50 AND coalesce(length(details), 0) <= 4000
        FROM audit_logs
), all_tables AS (
    SELECT unnest([
        'departments', 'employees', 'resources', 'resource_access', 'access_restrictions',
        'resource_versions', 'catalog_terms', 'resource_terms', 'resource_comments',
        'resource_files', 'audit_logs'
    ]) AS table_name
)
SELECT table_name, count(id) AS rows_read, count(id) FILTER (sound) AS rows_loaded,
       count(id) FILTER (NOT sound) AS rows_rejected, coalesce(max(id), 0) AS last_id
FROM all_tables LEFT JOIN judged USING (table_name)
GROUP BY ALL
