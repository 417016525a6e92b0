-- The accepted comments, once all requests have arrived.
WITH allowed (resource_id, actor_id) AS (
    SELECT resource_id, owner_id FROM resources
    UNION SELECT resource_id, employee_id FROM resource_access
)
SELECT DISTINCT request_id, resource_id, actor_id AS employee_id, body AS comment_text,
       request_ts AS created_at
FROM requests JOIN allowed USING (resource_id, actor_id)
WHERE operation = 'add_comment' AND body <> ''
