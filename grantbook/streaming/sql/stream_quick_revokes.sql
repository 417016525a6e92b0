-- Pairs of a grant entry and a revoke entry at most 24 hours later, once all have arrived.
SELECT g.log_id AS grant_log_id, r.log_id AS revoke_log_id, entity_id AS access_id,
       g.performed_by AS granted_by, r.performed_by AS revoked_by,
       g.performed_at AS granted_at, r.performed_at AS revoked_at
FROM audit_logs AS g
JOIN audit_logs AS r USING (entity_type, entity_id)
WHERE entity_type = 'access' AND g.action_type = 'grant' AND r.action_type = 'revoke'
  AND r.performed_at BETWEEN g.performed_at AND g.performed_at + INTERVAL 24 HOUR
