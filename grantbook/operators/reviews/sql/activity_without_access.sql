-- Comments, files and versions by people who held no grant at the time.
WITH activities (activity, activity_id, resource_id, employee_id, happened_at) AS (
    SELECT 'comment', comment_id, resource_id, employee_id, created_at FROM resource_comments
    UNION ALL SELECT 'file', file_id, resource_id, uploaded_by, uploaded_at FROM resource_files
    UNION ALL SELECT 'version', version_id, resource_id, created_by, created_at
        FROM resource_versions
)
SELECT a.*, CASE WHEN count(access_id) = 0 THEN 'no_grant' ELSE 'before_grant' END AS finding
FROM activities AS a
JOIN resources USING (resource_id)
LEFT JOIN resource_access USING (resource_id, employee_id)
WHERE a.employee_id <> owner_id
GROUP BY ALL
HAVING count(access_id) = count(*) FILTER (granted_at > happened_at)
