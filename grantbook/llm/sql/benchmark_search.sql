WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT DISTINCT NULL, item_id, text FROM benchmark
),
terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
        count(*) OVER (PARTITION BY term) AS df, count(DISTINCT doc_id) OVER () AS n_documents,
        sum(count(*)) OVER () AS n_terms
    FROM terms
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id, term
),
scores AS (
    SELECT q.item_id, p.doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1))) AS bigint)
        * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * length * n_documents) // n_terms)))
    ) AS bigint) AS score
    FROM terms q JOIN postings p USING (term)
    WHERE q.doc_id IS NULL
    GROUP BY ALL
)
SELECT item_id,
    CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS int) AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
