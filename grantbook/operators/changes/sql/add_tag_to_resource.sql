-- Partial: the receipt for tagging documents, without the issued id.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN NOT EXISTS (FROM catalog_terms WHERE kind = 'tag' AND term_id = tag_id)
                     THEN '-20019'
                WHEN EXISTS (
                    FROM resource_terms
                    WHERE kind = 'tag' AND term_id = tag_id AND resource_id = q.resource_id
                ) THEN '-20020'
                WHEN resource_id IS NULL OR actor_id IS NULL THEN 'NOT_NULL'
                WHEN resource_id NOT IN (SELECT resource_id FROM resources)
                     OR actor_id NOT IN (SELECT employee_id FROM employees) THEN 'FK_PARENT_MISSING'
           END AS fault
    FROM requests AS q
    WHERE operation = 'add_tag_to_resource'
), judged AS (
    SELECT *,
           CASE WHEN request_id > min(request_id) FILTER (fault IS NULL)
                                  OVER (PARTITION BY resource_id, tag_id)
                THEN '-20020' ELSE fault END AS error_code
    FROM checked
), done AS (
    SELECT request_id, tag_id AS term_id, actor_id AS assigned_by, request_ts AS assigned_at,
           concat('added tag to resource ', resource_id) AS details
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
