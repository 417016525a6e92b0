-- Partial: the receipt for filing documents under categories, without the issued id.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN NOT EXISTS (
                    FROM catalog_terms WHERE kind = 'category' AND term_id = category_id
                ) THEN '-20015'
                WHEN EXISTS (
                    FROM resource_terms
                    WHERE kind = 'category' AND term_id = category_id
                      AND resource_id = q.resource_id
                ) THEN '-20016'
                WHEN resource_id IS NULL OR actor_id IS NULL THEN 'NOT_NULL'
                WHEN resource_id NOT IN (SELECT resource_id FROM resources)
                     OR actor_id NOT IN (SELECT employee_id FROM employees) THEN 'FK_PARENT_MISSING'
           END AS fault
    FROM requests AS q
    WHERE operation = 'add_resource_category'
), judged AS (
    SELECT *,
           CASE WHEN request_id > min(request_id) FILTER (fault IS NULL)
                                  OVER (PARTITION BY resource_id, category_id)
                THEN '-20016' ELSE fault END AS error_code
    FROM checked
), done AS (
    SELECT request_id, category_id AS term_id, actor_id AS assigned_by, request_ts AS assigned_at,
           concat('added category to resource ', resource_id) AS details
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
