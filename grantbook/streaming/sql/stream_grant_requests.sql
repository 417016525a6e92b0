-- The first valid grant request of every pair, once all have arrived.
SELECT q.resource_id, q.employee_id, request_id, actor_id AS granted_by, request_ts AS granted_at,
       coalesce(actor_id = unit.manager_id, false)::INT AS is_manager_granted
FROM requests AS q
JOIN resources AS document ON document.resource_id = q.resource_id
JOIN employees AS grantee ON grantee.employee_id = q.employee_id
LEFT JOIN departments AS unit ON unit.department_id = grantee.department_id
WHERE operation = 'grant_resource_access'
  AND q.owner_id IN (SELECT employee_id FROM employees)
  AND actor_id IN (SELECT employee_id FROM employees)
  AND allow_access IS DISTINCT FROM 0
  AND NOT EXISTS (
      FROM resource_access WHERE resource_id = q.resource_id AND employee_id = q.employee_id)
  AND (actor_id = unit.manager_id OR (actor_id = document.owner_id AND NOT EXISTS (
      FROM access_restrictions
      WHERE employee_id = q.employee_id AND restricted_employee_id = q.actor_id)))
QUALIFY row_number() OVER (PARTITION BY q.resource_id, q.employee_id ORDER BY request_id) = 1
