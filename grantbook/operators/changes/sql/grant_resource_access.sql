-- Partial: the receipt for grant requests, without the issued id.
WITH checked AS (
    SELECT DISTINCT q.*, coalesce(q.actor_id = unit.manager_id, false) AS by_manager,
           CASE WHEN document.resource_id IS NULL THEN '-20004'
                WHEN grantee.employee_id IS NULL
                     OR NOT EXISTS (FROM employees WHERE employee_id = q.owner_id)
                     OR NOT EXISTS (FROM employees WHERE employee_id = q.actor_id) THEN '-20002'
                WHEN q.actor_id <> document.owner_id AND NOT by_manager THEN '-20006'
                WHEN grantee.allow_access = 0 THEN '-20007'
                WHEN NOT by_manager AND EXISTS (
                    FROM access_restrictions
                    WHERE employee_id = q.employee_id AND restricted_employee_id = q.actor_id
                ) THEN '-20008'
                WHEN EXISTS (
                    FROM resource_access
                    WHERE resource_id = q.resource_id AND employee_id = q.employee_id
                ) THEN '-20009' END AS fault
    FROM requests AS q
    LEFT JOIN resources AS document ON document.resource_id = q.resource_id
    LEFT JOIN employees AS grantee ON grantee.employee_id = q.employee_id
    LEFT JOIN departments AS unit ON unit.department_id = grantee.department_id
    WHERE operation = 'grant_resource_access'
), done AS (
    SELECT request_id, by_manager::INT AS is_manager_granted, request_ts AS granted_at,
           concat('access granted to resource ', resource_id, ' for employee ', employee_id)
               AS details
    FROM checked
    WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY resource_id, employee_id ORDER BY request_id) = 1
)
SELECT request_id,
       CASE WHEN done.request_id IS NULL THEN coalesce(fault, '-20009') END AS error_code,
       done.* EXCLUDE (request_id)
FROM checked LEFT JOIN done USING (request_id)
