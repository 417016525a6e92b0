-- The verdict on each request to delete a category.
WITH calls AS (
    SELECT DISTINCT request_id, category_id,
           EXISTS (FROM resource_terms WHERE kind = 'category' AND term_id = category_id) AS in_use,
           EXISTS (FROM catalog_terms WHERE kind = 'category' AND term_id = category_id) AS stored
    FROM requests
    WHERE operation = 'delete_category'
)
SELECT request_id, category_id, CASE WHEN in_use THEN '-20022' END AS error_code,
       stored AND NOT in_use AND request_id = min(request_id) OVER (PARTITION BY category_id)
           AS deleted
FROM calls
