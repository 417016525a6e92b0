-- Grants that were idle for over 365 days at the start of 2025.
WITH activity (resource_id, employee_id, happened_at) AS (
    SELECT resource_id, employee_id, unnest([created_at, updated_at]) FROM resource_comments
    UNION ALL SELECT resource_id, created_by, created_at FROM resource_versions
    UNION ALL SELECT resource_id, uploaded_by, uploaded_at FROM resource_files
), grants AS (
    SELECT access_id, resource_id, employee_id, max(happened_at) AS last_activity_at,
           epoch_us(TIMESTAMP '2025-01-01') - epoch_us(greatest(max(granted_at), max(happened_at)))
               AS idle_us
    FROM resource_access LEFT JOIN activity USING (resource_id, employee_id)
    GROUP BY ALL
)
SELECT access_id, resource_id, grants.employee_id, boss.employee_id AS reviewer_id,
       last_activity_at, idle_us // 86400000000 AS idle_days
FROM grants
LEFT JOIN employees AS grantee ON grantee.employee_id = grants.employee_id
LEFT JOIN departments USING (department_id)
LEFT JOIN employees AS boss ON boss.employee_id = manager_id
WHERE idle_us IS NULL OR idle_us > 365 * 86400000000
