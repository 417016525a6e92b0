-- The receipt for revocations by the owner, the grantee or the grantee's manager.
WITH checked AS (
    SELECT DISTINCT request_id, g.access_id, g.resource_id, g.employee_id,
           CASE WHEN g.access_id IS NULL THEN '-20033'
                WHEN (actor_id IN (document.owner_id, g.employee_id, unit.manager_id)) IS NOT TRUE
                     THEN '-20034'
                WHEN is_manager_granted = 1 AND actor_id IS DISTINCT FROM unit.manager_id
                     THEN '-20035' END AS fault
    FROM requests AS q
    LEFT JOIN resource_access AS g ON g.access_id = q.access_id
    LEFT JOIN resources AS document ON document.resource_id = g.resource_id
    LEFT JOIN employees AS grantee ON grantee.employee_id = g.employee_id
    LEFT JOIN departments AS unit ON unit.department_id = grantee.department_id
    WHERE operation = 'revoke_granted_access'
), judged AS (
    SELECT *,
           CASE WHEN request_id > min(request_id) FILTER (fault IS NULL)
                                  OVER (PARTITION BY access_id)
                THEN '-20033' ELSE fault END AS error_code
    FROM checked
), done AS (
    SELECT request_id, access_id, resource_id, employee_id FROM judged WHERE error_code IS NULL
)
SELECT request_id, error_code, done.* EXCLUDE (request_id)
FROM judged LEFT JOIN done USING (request_id)
