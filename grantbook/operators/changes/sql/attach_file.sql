-- Partial: the receipt for attachments, without the issued id.
WITH allowed (resource_id, employee_id) AS (
    SELECT resource_id, owner_id FROM resources
    UNION SELECT resource_id, employee_id FROM resource_access
), judged AS (
    SELECT DISTINCT *,
           CASE WHEN NOT EXISTS (
                    FROM allowed WHERE resource_id = q.resource_id AND employee_id = q.actor_id
                ) THEN '-20017'
                WHEN coalesce(name, '') = '' OR file_size IS NULL THEN 'NOT_NULL'
                WHEN length(name) > 255 OR length(file_type) > 100 THEN 'VALUE_TOO_LARGE'
           END AS error_code
    FROM requests AS q
    WHERE operation = 'attach_file'
), done AS (
    SELECT request_id, name AS file_name, file_size, sha256(file_content) AS content_sha256,
           concat('attached file to resource ', resource_id) AS details
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
