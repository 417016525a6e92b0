-- Grants made, revoked and in force per document and day, according to the audit log.
WITH entries AS (
    SELECT * FROM audit_logs
    WHERE entity_type = 'access' AND entity_id IS NOT NULL AND performed_at IS NOT NULL
), lives AS (
    SELECT split_part(details, ' ', 5)::BIGINT AS resource_id, performed_at AS began,
           (SELECT min(performed_at) FROM entries
            WHERE action_type = 'revoke' AND entity_id = g.entity_id
              AND performed_at >= g.performed_at) AS ended
    FROM entries AS g
    WHERE action_type = 'grant' AND regexp_full_match(
        details, 'access granted to resource [0-9]{1,18} for employee [0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY performed_at, log_id) = 1
), events AS (
    SELECT resource_id, began::DATE AS log_day, 1 AS step FROM lives
    UNION ALL SELECT resource_id, ended::DATE, -1 FROM lives WHERE ended IS NOT NULL
)
SELECT resource_id, log_day, count(*) FILTER (step = 1) AS granted,
       count(*) FILTER (step = -1) AS revoked,
       (sum(sum(step)) OVER (PARTITION BY resource_id ORDER BY log_day))::BIGINT AS in_force
FROM events
GROUP BY resource_id, log_day
