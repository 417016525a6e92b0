-- Rules from one or two tags to another.
WITH items AS (
    SELECT DISTINCT resource_id, term_id FROM resource_terms WHERE kind = 'tag'
), antecedents AS (
    SELECT resource_id, list_sort(list_distinct([a.term_id, b.term_id])) AS tags,
           count(*) OVER (PARTITION BY a.term_id, b.term_id) AS support
    FROM items AS a JOIN items AS b USING (resource_id)
    WHERE a.term_id <= b.term_id
), rules AS (
    SELECT tags, support, term_id AS consequent, count(*) AS together
    FROM antecedents JOIN items USING (resource_id)
    WHERE NOT list_contains(tags, term_id)
    GROUP BY ALL
), shares AS (
    SELECT term_id AS consequent, count(*) AS holders,
           (SELECT count(DISTINCT resource_id) FROM items) AS baskets
    FROM items
    GROUP BY term_id
)
SELECT array_to_string(tags, ',') AS antecedent, consequent, together,
       together / support AS confidence, (together / support) / (holders / baskets) AS lift
FROM rules JOIN shares USING (consequent)
WHERE together >= 3 AND 2000 * together >= baskets AND 4 * together >= support
