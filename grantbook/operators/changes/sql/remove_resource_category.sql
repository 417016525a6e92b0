-- The receipt for taking documents out of categories.
WITH checked AS (
    SELECT DISTINCT request_id, link.*,
           CASE WHEN link.link_id IS NULL THEN 'NO_DATA_FOUND'
                WHEN actor_id IS NOT NULL AND actor_id NOT IN (SELECT employee_id FROM employees)
                     THEN 'FK_PARENT_MISSING' END AS fault
    FROM requests AS q
    LEFT JOIN resource_terms AS link ON link.link_id = q.link_id AND kind = 'category'
    WHERE operation = 'remove_resource_category'
), judged AS (
    SELECT *,
           CASE WHEN request_id > min(request_id) FILTER (fault IS NULL) OVER (PARTITION BY link_id)
                THEN 'NO_DATA_FOUND' ELSE fault END AS error_code
    FROM checked
), done AS (
    SELECT request_id, term_id AS category_id,
           concat('removed category from resource ', resource_id) AS details
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
