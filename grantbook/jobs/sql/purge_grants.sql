-- The grants that a direct delete matches, each with the first such request.
SELECT g.access_id, g.resource_id, g.employee_id, min(request_id) AS request_id
FROM resource_access AS g
JOIN requests AS q
  ON coalesce(q.access_id = g.access_id, true)
 AND coalesce(q.resource_id = g.resource_id, true)
 AND coalesce(q.employee_id = g.employee_id, true)
WHERE operation = 'delete_grant' AND coalesce(q.access_id, q.resource_id, q.employee_id) IS NOT NULL
GROUP BY ALL
