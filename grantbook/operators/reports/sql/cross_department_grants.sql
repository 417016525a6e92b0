-- Grants from each department to the members of other departments, by the target's name.
SELECT grantor.department_id, target.name AS target_department, count(*) AS access_count
FROM resource_access AS grants
JOIN employees AS grantor ON grantor.employee_id = grants.granted_by
JOIN employees AS grantee ON grantee.employee_id = grants.employee_id
JOIN departments AS target ON target.department_id = grantee.department_id
WHERE grantor.department_id <> target.department_id
GROUP BY ALL
ORDER BY grantor.department_id, access_count DESC, target_department
