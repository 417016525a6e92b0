-- Each employee's work sessions, once all audit entries have arrived.
WITH marked AS (
    SELECT *, performed_at - lag(performed_at) OVER timeline > INTERVAL 30 MINUTE AS opens
    FROM audit_logs
    WHERE performed_by IS NOT NULL AND performed_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY performed_by ORDER BY performed_at, log_id)
), grouped AS (
    SELECT *, count(*) FILTER (opens) OVER timeline AS sitting
    FROM marked
    WINDOW timeline AS (PARTITION BY performed_by ORDER BY performed_at, log_id)
)
SELECT performed_by AS employee_id, min(performed_at) AS session_start,
       max(performed_at) AS session_end, count(*) AS entries,
       count(*) FILTER (action_type = 'grant') AS grants
FROM grouped
GROUP BY performed_by, sitting
