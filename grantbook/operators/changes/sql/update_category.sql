-- The receipt for changes to categories.
WITH calls AS (
    SELECT DISTINCT *,
           EXISTS (FROM catalog_terms WHERE kind = 'category' AND term_id = category_id) AS matched
    FROM requests
    WHERE operation = 'update_category'
), judged AS (
    SELECT *,
           CASE WHEN NOT matched THEN NULL
                WHEN coalesce(name, '') = '' THEN 'NOT_NULL'
                WHEN length(name) > 100 OR length(body) > 500 THEN 'VALUE_TOO_LARGE'
           END AS error_code
    FROM calls
), done AS (
    SELECT request_id, first_value(name) OVER latest AS final_name,
           first_value(nullif(body, '')) OVER latest AS final_description
    FROM judged
    WHERE matched AND error_code IS NULL
    WINDOW latest AS (PARTITION BY category_id ORDER BY request_id DESC)
)
SELECT request_id, matched, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
