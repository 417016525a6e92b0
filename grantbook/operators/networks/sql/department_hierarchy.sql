-- Each department's root, depth and path. What no top department reaches is cyclic.
WITH RECURSIVE placed AS (
    SELECT department_id, CASE WHEN parent_id IS NULL THEN 'rooted' ELSE 'orphaned' END AS status,
           department_id AS root_id, 0 AS depth, name AS path
    FROM departments AS top
    WHERE NOT EXISTS (FROM departments WHERE department_id = top.parent_id)
    UNION ALL
    SELECT child.department_id, status, root_id, depth + 1, concat(path, ' / ', child.name)
    FROM placed
    JOIN departments AS child ON child.parent_id = placed.department_id
)
SELECT department_id, coalesce(status, 'cyclic') AS status, root_id, depth, path
FROM departments LEFT JOIN placed USING (department_id)
