-- One complete record per document.
WITH latest AS (
    SELECT resource_id, version_number, content FROM resource_versions
    QUALIFY row_number() OVER (
        PARTITION BY resource_id ORDER BY version_number DESC, version_id DESC) = 1
), named AS (
    SELECT DISTINCT resource_id, kind, name
    FROM resource_terms JOIN catalog_terms USING (term_id, kind)
)
SELECT resource_id, title, first_name || ' ' || last_name AS owner_name, version_number, content,
       coalesce((SELECT list(name ORDER BY name) FROM named
                 WHERE kind = 'category' AND resource_id = d.resource_id), []) AS categories,
       coalesce((SELECT list(name ORDER BY name) FROM named
                 WHERE kind = 'tag' AND resource_id = d.resource_id), []) AS tags,
       (SELECT count(DISTINCT employee_id) FROM resource_access WHERE resource_id = d.resource_id)
           AS grantees,
       (SELECT count(*) FROM resource_comments WHERE resource_id = d.resource_id) AS comments,
       (SELECT count(*) FROM resource_files WHERE resource_id = d.resource_id) AS files
FROM resources AS d
LEFT JOIN employees ON employee_id = owner_id
LEFT JOIN latest USING (resource_id)
