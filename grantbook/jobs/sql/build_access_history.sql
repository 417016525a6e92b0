-- The periods in which each employee held each document.
WITH entries AS (
    SELECT * FROM audit_logs
    WHERE entity_type = 'access' AND performed_at IS NOT NULL AND entity_id IS NOT NULL
      AND entity_id NOT IN (SELECT access_id FROM resource_access)
), lives AS (
    SELECT access_id, resource_id, employee_id, coalesce(granted_at, '-infinity') AS began,
           'infinity'::TIMESTAMP AS ended, true AS is_stored
    FROM resource_access
    UNION ALL
    SELECT entity_id, split_part(details, ' ', 5)::BIGINT, split_part(details, ' ', 8)::BIGINT,
           performed_at,
           coalesce((SELECT min(performed_at) FROM entries
                     WHERE action_type = 'revoke' AND entity_id = g.entity_id
                       AND performed_at >= g.performed_at), 'infinity'),
           false
    FROM entries AS g
    WHERE action_type = 'grant' AND regexp_full_match(
        details, 'access granted to resource [0-9]{1,18} for employee [0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY performed_at, log_id) = 1
), marked AS (
    SELECT *, coalesce(began > max(ended) OVER (
        PARTITION BY resource_id, employee_id ORDER BY began, access_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM lives
), numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY resource_id, employee_id ORDER BY began, access_id) AS period
    FROM marked
)
SELECT resource_id, employee_id, nullif(min(began), '-infinity') AS valid_from,
       nullif(max(ended), 'infinity') AS valid_to, count(*) AS grants,
       bool_or(is_stored) AS still_held
FROM numbered
GROUP BY resource_id, employee_id, period
