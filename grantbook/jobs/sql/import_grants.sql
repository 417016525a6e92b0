-- Directly loaded grants as prepared for the table, with their verdicts.
WITH calls AS (
    SELECT DISTINCT * FROM requests WHERE operation = 'insert_grant'
), prepared AS (
    SELECT request_id,
           coalesce(access_id, count(*) FILTER (access_id IS NULL) OVER (ORDER BY request_id) + (
               SELECT coalesce(max(access_id), 0)
               FROM (SELECT access_id FROM resource_access UNION SELECT access_id FROM calls)
           )) AS access_id,
           resource_id, employee_id, actor_id AS granted_by,
           coalesce(row_ts, request_ts) AS granted_at, flag AS is_manager_granted
    FROM calls
), checked AS (
    SELECT *,
           CASE WHEN resource_id IS NULL OR employee_id IS NULL OR granted_by IS NULL
                     THEN 'NOT_NULL'
                WHEN is_manager_granted NOT BETWEEN -9 AND 9 THEN 'VALUE_TOO_LARGE'
                WHEN access_id IN (SELECT access_id FROM resource_access) THEN 'DUPLICATE_KEY'
           END AS fault,
           resource_id IN (SELECT resource_id FROM resources)
               AND employee_id IN (SELECT employee_id FROM employees)
               AND granted_by IN (SELECT employee_id FROM employees) AS has_parents
    FROM prepared
)
SELECT * EXCLUDE (fault, has_parents),
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN request_id > min(request_id) FILTER (fault IS NULL AND has_parents)
                              OVER (PARTITION BY access_id) THEN 'DUPLICATE_KEY'
            WHEN NOT has_parents THEN 'FK_PARENT_MISSING' END AS error_code
FROM checked
