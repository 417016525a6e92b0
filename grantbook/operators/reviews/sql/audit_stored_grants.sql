-- The stored grants that break one of today's rules.
WITH findings AS (
    SELECT access_id,
           owner_id IS NULL OR grantee.employee_id IS NULL
               OR granted_by NOT IN (SELECT employee_id FROM employees) AS dangling,
           (granted_by IN (owner_id, manager_id)) IS NOT TRUE AS unauthorised,
           coalesce(allow_access = 0, false) AS opted_out,
           granted_by IS DISTINCT FROM manager_id AND EXISTS (
               FROM access_restrictions
               WHERE employee_id = g.employee_id AND restricted_employee_id = g.granted_by
           ) AS restricted,
           access_id > min(access_id) OVER (PARTITION BY g.resource_id, g.employee_id) AS duplicate,
           is_manager_granted IS DISTINCT FROM coalesce(granted_by = manager_id, false)::INT
               AS wrong_flag
    FROM resource_access AS g
    LEFT JOIN resources AS document ON document.resource_id = g.resource_id
    LEFT JOIN employees AS grantee ON grantee.employee_id = g.employee_id
    LEFT JOIN departments USING (department_id)
)
SELECT * FROM findings
WHERE dangling OR unauthorised OR opted_out OR restricted OR duplicate OR wrong_flag
