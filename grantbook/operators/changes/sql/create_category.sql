-- Partial: the receipt for new categories, without the issued id.
WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN coalesce(name, '') = '' THEN 'NOT_NULL'
                WHEN length(name) > 100 OR length(body) > 500 THEN 'VALUE_TOO_LARGE'
           END AS error_code
    FROM requests
    WHERE operation = 'create_category'
), done AS (
    SELECT request_id, nullif(body, '') AS description,
           concat('created new category: ', name) AS details
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
