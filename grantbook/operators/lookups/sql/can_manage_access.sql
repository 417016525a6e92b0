-- Whether one existing employee is the other, or heads the other's department.
SELECT DISTINCT request_id, q.employee_id, target_id,
       coalesce(asker.employee_id IN (target.employee_id, unit.manager_id), false) AS can_manage
FROM requests AS q
LEFT JOIN employees AS asker ON asker.employee_id = q.employee_id
LEFT JOIN employees AS target ON target.employee_id = q.target_id
LEFT JOIN departments AS unit ON unit.department_id = target.department_id
WHERE operation = 'can_manage_access'
