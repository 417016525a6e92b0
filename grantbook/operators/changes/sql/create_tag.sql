-- Partial: the receipt for new tags, without the issued id.
WITH checked AS (
    SELECT DISTINCT request_id, name,
           CASE WHEN lower(nullif(name, '')) IN (
                    SELECT lower(name) FROM catalog_terms WHERE kind = 'tag'
                ) THEN '-20021'
                WHEN coalesce(name, '') = '' THEN 'NOT_NULL'
                WHEN length(name) > 50 THEN 'VALUE_TOO_LARGE' END AS fault
    FROM requests
    WHERE operation = 'create_tag'
), judged AS (
    SELECT *,
           CASE WHEN request_id > min(request_id) FILTER (fault IS NULL)
                                  OVER (PARTITION BY lower(name))
                THEN '-20021' ELSE fault END AS error_code
    FROM checked
), done AS (
    SELECT request_id, name AS tag_name, concat('created new tag: ', name) AS details
    FROM judged
    WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
