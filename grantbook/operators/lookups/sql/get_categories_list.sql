-- Every category with its number of links.
SELECT term_id AS category_id, name, description, count(link_id) AS resources_count
FROM catalog_terms
LEFT JOIN resource_terms USING (term_id, kind)
WHERE kind = 'category'
GROUP BY ALL
ORDER BY name, category_id
