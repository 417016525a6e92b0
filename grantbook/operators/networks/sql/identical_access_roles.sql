-- Employees who hold exactly the same set of more than three documents.
WITH sets AS (
    SELECT employee_id, list_sort(list(DISTINCT resource_id)) AS documents
    FROM resource_access
    GROUP BY ALL
)
SELECT employee_id, min(employee_id) OVER same AS role_id, count(*) OVER same AS members,
       len(documents) AS resource_count
FROM sets
WHERE len(documents) > 3
WINDOW same AS (PARTITION BY documents)
QUALIFY members > 1
