-- The three documents of each department with the most distinct grantees.
WITH reach AS (
    SELECT owner.department_id, r.resource_id, r.title, count(DISTINCT g.employee_id) AS grantees,
           count(DISTINCT g.employee_id) FILTER (reader.department_id <> owner.department_id)
               AS outside_grantees
    FROM resources AS r
    JOIN employees AS owner ON owner.employee_id = r.owner_id
    JOIN resource_access AS g ON g.resource_id = r.resource_id
    LEFT JOIN employees AS reader ON reader.employee_id = g.employee_id
    WHERE owner.department_id IS NOT NULL
    GROUP BY ALL
)
SELECT department_id,
       (row_number() OVER (PARTITION BY department_id ORDER BY grantees DESC, resource_id))::INT
           AS position,
       resource_id, title, grantees, outside_grantees
FROM reach
QUALIFY position <= 3
