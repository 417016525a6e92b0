-- Audit entries per hour and kind of change, once all have arrived.
SELECT date_trunc('hour', performed_at) AS hour_start, action_type, entity_type,
       count(*) AS entries, count(*) - count(performed_by) AS unattributed,
       min(performed_at) AS first_at, max(performed_at) AS last_at
FROM audit_logs
WHERE performed_at IS NOT NULL
GROUP BY ALL
