-- The ten newest hits of every search among the documents that its caller owns or holds.
WITH searches AS (
    SELECT DISTINCT request_id, actor_id, category_id, tag_id, owner_id, created_from, created_to,
           '%' || lower(coalesce(search_text, '')) || '%' AS pattern
    FROM requests
    WHERE operation = 'search_resources'
), visible AS (
    SELECT owner_id AS actor_id, resource_id FROM resources
    UNION
    SELECT employee_id, resource_id FROM resource_access
)
SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id ORDER BY created_at DESC NULLS FIRST, resource_id
       ))::INT AS position,
       resource_id, title, count(*) OVER (PARTITION BY request_id) AS total_hits
FROM searches AS s
JOIN visible USING (actor_id)
JOIN resources AS d USING (resource_id)
WHERE (s.owner_id IS NULL OR s.owner_id = d.owner_id)
  AND (created_from IS NULL OR created_at >= created_from)
  AND (created_to IS NULL OR created_at <= created_to)
  AND (category_id IS NULL OR category_id IN (
      SELECT term_id FROM resource_terms WHERE kind = 'category' AND resource_id = d.resource_id))
  AND (tag_id IS NULL OR tag_id IN (
      SELECT term_id FROM resource_terms WHERE kind = 'tag' AND resource_id = d.resource_id))
  AND (lower(title) LIKE pattern OR EXISTS (
      FROM resource_versions WHERE resource_id = d.resource_id AND lower(content) LIKE pattern))
QUALIFY position <= 10
