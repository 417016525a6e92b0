-- The version that was current when each comment was written.
WITH placed AS (
    SELECT comment_id, resource_id, c.created_at IS NOT NULL AS dated,
           max({t: v.created_at, n: version_number, id: version_id})
               FILTER (v.created_at <= c.created_at) AS seen,
           count(*) FILTER (v.created_at > c.created_at) AS later
    FROM resource_comments AS c
    LEFT JOIN resource_versions AS v USING (resource_id)
    GROUP BY ALL
)
SELECT comment_id, resource_id, seen.id AS version_id, seen.n AS version_number,
       CASE WHEN dated THEN later END AS later_versions
FROM placed
