WITH vectors AS (
    SELECT vec_id, label,
        list_transform(embedding, lambda x: floor(256 * CAST(x AS double))) AS vector
    FROM embeddings
    WHERE label IS NOT NULL
        AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS same_label,
        CAST(list_dot_product(a.vector, r.vector) AS bigint) AS score
    FROM vectors a JOIN vectors r ON a.vec_id != r.vec_id
    WHERE a.vec_id % 100 = 0
),
positives AS (
    SELECT * FROM scores
    WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    CAST(row_number() OVER by_score AS int) AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
WINDOW by_score AS (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)
QUALIFY rank <= 5
