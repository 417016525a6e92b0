-- Grants on which the table and the audit log disagree.
WITH entries AS (
    SELECT *, entity_id AS access_id FROM audit_logs
    WHERE entity_type = 'access' AND entity_id IS NOT NULL
), first_grants AS (
    SELECT * FROM entries
    WHERE action_type = 'grant'
    QUALIFY row_number() OVER (PARTITION BY access_id ORDER BY log_id) = 1
), facts AS (
    SELECT *, granted_by IS NOT NULL AS stored,
           access_id IN (SELECT access_id FROM entries WHERE action_type = 'revoke') AS revoked
    FROM resource_access FULL JOIN first_grants USING (access_id)
)
SELECT access_id,
       CASE WHEN stored AND revoked THEN 'revoked_but_stored'
            WHEN NOT stored AND NOT revoked THEN 'vanished'
            WHEN log_id IS NULL AND granted_at >= TIMESTAMP '2024-01-01' THEN 'unlogged'
            WHEN NOT stored OR log_id IS NULL THEN NULL
            WHEN performed_by IS DISTINCT FROM granted_by THEN 'wrong_actor'
            WHEN details IS DISTINCT FROM
                 concat('access granted to resource ', resource_id, ' for employee ', employee_id)
                 THEN 'wrong_details' END AS finding,
       log_id AS grant_log_id
FROM facts
WHERE finding IS NOT NULL
