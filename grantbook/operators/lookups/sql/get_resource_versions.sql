-- Every version whose author exists, numbered from the highest version down.
SELECT resource_id,
       row_number() OVER (PARTITION BY resource_id ORDER BY version_number DESC, version_id)
           AS position,
       version_id, title, version_number, history.created_at,
       concat(first_name, ' ', last_name) AS created_by
FROM resource_versions AS history
JOIN employees ON employee_id = history.created_by
