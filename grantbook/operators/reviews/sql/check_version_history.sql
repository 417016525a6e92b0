-- Documents with faults in their version history.
WITH ordered AS (
    SELECT *, lag(created_at) OVER history AS time_before,
           lead(version_id) OVER history IS NULL AS is_latest
    FROM resource_versions
    WINDOW history AS (PARTITION BY resource_id ORDER BY version_number, version_id)
), summary AS (
    SELECT resource_id, count(*) AS versions, max(version_number) AS latest_number,
           count(*) - count(DISTINCT version_number) AS repeated_numbers,
           greatest(max(version_number), 0)
               - count(DISTINCT version_number) FILTER (version_number >= 1) AS missing_numbers,
           count(*) FILTER (ordered.created_at < time_before) AS time_reversals,
           bool_or(is_latest AND ordered.title <> resources.title) AS title_stale
    FROM ordered
    JOIN resources USING (resource_id)
    GROUP BY resource_id
)
SELECT * FROM summary
WHERE title_stale OR repeated_numbers > 0 OR missing_numbers > 0 OR time_reversals > 0
