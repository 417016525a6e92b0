-- For every call of a lookup, the number of rows that it returns and their range of ids.
WITH members AS (FROM employees SEMI JOIN departments USING (department_id)),
owned AS (FROM resources SEMI JOIN employees ON employee_id = owner_id),
categories AS (FROM catalog_terms WHERE kind = 'category'),
filed AS (FROM resource_terms JOIN owned USING (resource_id) WHERE kind = 'category'),
calls (lookup, argument_id) AS (
    SELECT unnest(['get_employees_list', 'get_categories_list']), 0::BIGINT
    UNION ALL SELECT 'get_department_info', department_id FROM departments
    UNION ALL SELECT unnest(
        ['get_employee_details', 'get_employee_resources', 'get_shared_resources']
    ), employee_id FROM employees
    UNION ALL SELECT 'get_resource_versions', resource_id FROM resources
    UNION ALL SELECT unnest(['get_category_resources', 'search_resources']), term_id FROM categories
),
returned (lookup, argument_id, id) AS (
    SELECT 'get_employees_list', 0::BIGINT, employee_id FROM members
    UNION ALL SELECT 'get_categories_list', 0, term_id FROM categories
    UNION ALL SELECT 'get_department_info', department_id, department_id FROM departments
    UNION ALL SELECT 'get_employee_details', employee_id, employee_id FROM members
    UNION ALL SELECT 'get_employee_resources', owner_id, resource_id FROM resources
    UNION ALL SELECT 'get_shared_resources', employee_id, resource_id
        FROM resource_access SEMI JOIN owned USING (resource_id)
    UNION ALL SELECT 'get_resource_versions', resource_id, version_id
        FROM resource_versions SEMI JOIN employees ON employee_id = created_by
    UNION ALL SELECT 'get_category_resources', term_id, resource_id FROM filed
    UNION ALL SELECT DISTINCT 'search_resources', term_id, resource_id FROM filed
        WHERE lower(title) LIKE '%guide%' OR resource_id IN (
            SELECT resource_id FROM resource_versions WHERE lower(content) LIKE '%guide%')
)
SELECT lookup, argument_id, count(id) AS row_count, min(id) AS lowest_id, max(id) AS highest_id
FROM calls LEFT JOIN returned USING (lookup, argument_id)
GROUP BY lookup, argument_id
