-- Attachment sizes by owning department and media type, with all subtotals.
WITH files AS (
    SELECT department_id, file_size, octet_length(file_content) AS stored,
           coalesce(nullif(lower(trim(file_type, ' ')), ''), 'unknown') AS media_type
    FROM resource_files
    LEFT JOIN resources USING (resource_id)
    LEFT JOIN employees ON employee_id = owner_id
)
SELECT ['department_type', 'department', 'type', 'all'][grouping(department_id, media_type) + 1]
           AS grouping_level,
       department_id, media_type, count(*) AS files, sum(file_size)::BIGINT AS stated_bytes,
       coalesce(sum(stored), 0)::BIGINT AS stored_bytes,
       count(*) FILTER (stored <> file_size) AS size_mismatches
FROM files
GROUP BY CUBE (department_id, media_type)
HAVING count(*) > 0
