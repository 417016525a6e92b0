-- Partial: the receipt for new versions, without the issued id.
WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN NOT EXISTS (FROM resources WHERE resource_id = q.resource_id) THEN '-20004'
                WHEN coalesce(title, '') = '' OR actor_id IS NULL THEN 'NOT_NULL'
                WHEN length(title) > 255 THEN 'VALUE_TOO_LARGE'
                WHEN actor_id NOT IN (SELECT employee_id FROM employees) THEN 'FK_PARENT_MISSING'
           END AS error_code,
           (SELECT max(version_number) FROM resource_versions WHERE resource_id = q.resource_id)
               AS highest
    FROM requests AS q
    WHERE operation = 'create_resource_version'
), done AS (
    SELECT request_id,
           coalesce(highest, 0) + row_number() OVER (PARTITION BY resource_id ORDER BY request_id)
               AS version_number,
           concat('created new version ', version_number) AS details,
           first_value(title) OVER latest AS final_title,
           first_value(request_ts) OVER latest AS final_updated_at
    FROM judged
    WHERE error_code IS NULL
    WINDOW latest AS (PARTITION BY resource_id ORDER BY request_id DESC)
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
