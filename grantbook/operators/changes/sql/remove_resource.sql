-- The receipt for removals of documents.
WITH calls AS (
    SELECT DISTINCT request_id, resource_id, actor_id
    FROM requests
    WHERE operation = 'remove_resource'
), checked AS (
    SELECT *,
           CASE WHEN owner_id IS NULL THEN '-20004'
                WHEN actor_id IS DISTINCT FROM owner_id THEN '-20005'
                WHEN resource_id IN (
                    SELECT resource_id FROM resource_versions
                    UNION SELECT resource_id FROM resource_terms
                    UNION SELECT resource_id FROM resource_comments
                    UNION SELECT resource_id FROM resource_files
                ) THEN 'FK_CHILD_EXISTS' END AS fault
    FROM calls LEFT JOIN resources USING (resource_id)
), judged AS (
    SELECT *,
           CASE WHEN request_id > min(request_id) FILTER (fault IS NULL)
                                  OVER (PARTITION BY resource_id)
                THEN '-20004' ELSE fault END AS error_code
    FROM checked
), done AS (
    SELECT request_id, resource_id,
           (SELECT count(*) FROM resource_access WHERE resource_id = judged.resource_id)
               AS grants_deleted
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
