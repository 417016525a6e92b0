-- Whether each request's department, employee and document exist.
SELECT DISTINCT request_id, operation,
       EXISTS (FROM departments WHERE department_id = q.department_id) AS department_exists,
       EXISTS (FROM employees WHERE employee_id = q.employee_id) AS employee_exists,
       EXISTS (FROM resources WHERE resource_id = q.resource_id) AS resource_exists
FROM requests AS q
