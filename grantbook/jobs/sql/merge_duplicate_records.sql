WITH tags AS (
    SELECT term_id, kind, min(term_id) OVER (PARTITION BY lower(name)) AS kept_id
    FROM catalog_terms
    WHERE kind = 'tag'
),
grouped(table_name, dropped_id, kept_id) AS (
    SELECT 'catalog_terms', term_id, kept_id FROM tags
    UNION ALL
    SELECT 'resource_terms', link_id,
        min(link_id) OVER (PARTITION BY resource_id, kind, coalesce(kept_id, term_id))
    FROM resource_terms LEFT JOIN tags USING (term_id, kind)
    UNION ALL
    SELECT 'resource_access', access_id, min(access_id) OVER (PARTITION BY resource_id, employee_id)
    FROM resource_access
    UNION ALL
    SELECT 'access_restrictions', restriction_id,
        min(restriction_id) OVER (PARTITION BY employee_id, restricted_employee_id)
    FROM access_restrictions
)
SELECT * FROM grouped WHERE dropped_id != kept_id
