-- The documents of every category, numbered newest first.
SELECT term_id AS category_id,
       row_number() OVER (
           PARTITION BY term_id ORDER BY resources.created_at DESC NULLS FIRST, resource_id, link_id
       ) AS position,
       link_id, resource_id, title, concat(first_name, ' ', last_name) AS owner_name,
       resources.created_at
FROM resource_terms
JOIN resources USING (resource_id)
JOIN employees ON employee_id = owner_id
WHERE kind = 'category'
