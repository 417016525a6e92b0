-- The grants that remain after interleaved restrictions, revocations and grants.
WITH calls AS (
    SELECT DISTINCT request_id, request_ts, operation, actor_id, employee_id, target_id, owner_id,
           resource_id, access_id, flag
    FROM requests
), people AS (
    SELECT employee_id, allow_access, manager_id
    FROM employees LEFT JOIN departments USING (department_id)
), switches AS (
    SELECT request_id, employee_id, target_id, coalesce(flag = 1, false) AS is_on
    FROM calls JOIN people USING (employee_id)
    WHERE operation = 'restrict_access' AND (target_id IS NULL OR (
        target_id IN (SELECT employee_id FROM people) AND target_id IS DISTINCT FROM manager_id))
), stored AS (
    SELECT g.*, (
        SELECT min(request_id) FROM calls
        WHERE operation = 'revoke_resource_access' AND access_id = g.access_id
          AND actor_id IN (SELECT employee_id FROM employees)
          AND (actor_id = manager_id OR (
              is_manager_granted IS DISTINCT FROM 1 AND actor_id IN (g.granted_by, g.employee_id)))
    ) AS revoked_in
    FROM resource_access AS g LEFT JOIN people USING (employee_id)
)
SELECT 'stored' AS origin, access_id AS origin_id, resource_id, employee_id, granted_by, granted_at,
       is_manager_granted
FROM stored
WHERE revoked_in IS NULL
UNION ALL
SELECT 'request', request_id, resource_id, employee_id, actor_id, request_ts,
       coalesce(actor_id = manager_id, false)::INT
FROM calls AS q
JOIN people USING (employee_id)
JOIN resources AS document USING (resource_id)
WHERE operation = 'grant_resource_access'
  AND q.owner_id IN (SELECT employee_id FROM employees)
  AND actor_id IN (SELECT employee_id FROM employees)
  AND NOT coalesce((
      SELECT arg_max(is_on, request_id) FROM switches
      WHERE employee_id = q.employee_id AND target_id IS NULL AND request_id < q.request_id
  ), allow_access = 0, false)
  AND (actor_id = manager_id OR (actor_id = document.owner_id AND NOT coalesce((
      SELECT arg_max(is_on, request_id) FROM switches
      WHERE employee_id = q.employee_id AND target_id = q.actor_id AND request_id < q.request_id
  ), EXISTS (
      FROM access_restrictions
      WHERE employee_id = q.employee_id AND restricted_employee_id = q.actor_id
  ))))
  AND NOT EXISTS (
      FROM stored
      WHERE resource_id = q.resource_id AND employee_id = q.employee_id
        AND (revoked_in IS NULL OR revoked_in > q.request_id))
QUALIFY row_number() OVER (PARTITION BY resource_id, employee_id ORDER BY request_id) = 1
