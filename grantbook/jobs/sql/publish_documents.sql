-- Partial: the receipt for published documents, without the issued id.
WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN NOT EXISTS (FROM employees WHERE employee_id = q.owner_id) THEN '-20002'
                WHEN coalesce(title, '') = '' THEN 'NOT_NULL'
                WHEN length(title) > 255 THEN 'VALUE_TOO_LARGE'
                WHEN coalesce(name, '') = '' THEN 'NOT_NULL'
                WHEN length(name) > 50 THEN 'VALUE_TOO_LARGE'
                WHEN NOT EXISTS (
                    FROM catalog_terms WHERE kind = 'category' AND term_id = category_id
                ) THEN '-20015' END AS error_code,
           (SELECT arg_min(name, term_id) FROM catalog_terms
            WHERE kind = 'tag' AND lower(name) = lower(q.name)) AS stored_name
    FROM requests AS q
    WHERE operation = 'publish_document'
), done AS (
    SELECT request_id, coalesce(stored_name, first_value(name) OVER same_tag) AS tag_name,
           stored_name IS NULL AND row_number() OVER same_tag = 1 AS tag_created,
           lower(title) LIKE '%guide%' OR lower(coalesce(body, '')) LIKE '%guide%' AS found
    FROM judged
    WHERE error_code IS NULL
    WINDOW same_tag AS (PARTITION BY lower(name) ORDER BY request_id)
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
