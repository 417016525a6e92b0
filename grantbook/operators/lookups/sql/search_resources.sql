-- Every hit of every search, numbered newest first.
WITH searches AS (
    SELECT DISTINCT request_id, category_id, tag_id, owner_id, created_from, created_to,
           '%' || lower(coalesce(search_text, '')) || '%' AS pattern
    FROM requests
    WHERE operation = 'search_resources'
)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY d.created_at DESC NULLS FIRST, resource_id
       ) AS position,
       resource_id, title, concat(first_name, ' ', last_name) AS owner_name, d.created_at
FROM searches AS s
JOIN resources AS d ON s.owner_id IS NULL OR s.owner_id = d.owner_id
JOIN employees ON employee_id = d.owner_id
WHERE (created_from IS NULL OR d.created_at >= created_from)
  AND (created_to IS NULL OR d.created_at <= created_to)
  AND (category_id IS NULL OR category_id IN (
      SELECT term_id FROM resource_terms WHERE kind = 'category' AND resource_id = d.resource_id))
  AND (tag_id IS NULL OR tag_id IN (
      SELECT term_id FROM resource_terms WHERE kind = 'tag' AND resource_id = d.resource_id))
  AND (lower(title) LIKE pattern OR EXISTS (
      FROM resource_versions WHERE resource_id = d.resource_id AND lower(content) LIKE pattern))
