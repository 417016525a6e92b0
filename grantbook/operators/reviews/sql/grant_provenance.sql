-- The length of the shortest chain of grants from the owner to each grant.
WITH RECURSIVE reached (resource_id, person, steps) USING KEY (resource_id, person) AS (
    SELECT resource_id, owner_id, 0 FROM resources
    UNION ALL
    SELECT DISTINCT g.resource_id, g.employee_id, steps + 1
    FROM reached
    JOIN resource_access AS g ON g.resource_id = reached.resource_id AND granted_by = person
    ANTI JOIN recurring.reached AS seen
        ON seen.resource_id = g.resource_id AND seen.person = g.employee_id
)
SELECT access_id, g.resource_id, employee_id, steps + 1 AS hops
FROM resource_access AS g
LEFT JOIN reached ON reached.resource_id = g.resource_id AND person = granted_by
