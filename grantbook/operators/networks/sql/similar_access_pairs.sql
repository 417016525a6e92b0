-- All pairs of employees whose sets of documents have a Jaccard similarity of at least 4/5.
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY employee_id) AS size
    FROM (SELECT DISTINCT employee_id, resource_id FROM resource_access)
    QUALIFY size > 3
)
SELECT a.employee_id AS employee_a, b.employee_id AS employee_b, count(*) AS shared_resources,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM holdings AS a
JOIN holdings AS b ON a.resource_id = b.resource_id AND a.employee_id < b.employee_id
GROUP BY a.employee_id, b.employee_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
