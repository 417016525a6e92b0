"""Tests for threshold joins and hard negative mining against brute-force pairwise scoring."""

import math
import random
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantbook.llm import negatives, queries
from grantbook.llm.negatives import mine_hard_negatives
from grantbook.llm.threshold_join import InvertedIndex, BandedVectors
from tests.llm.corpus import run_sql
from tests.support.tables import to_multiset, tuples

SCHEMA = "vec_id long, label string, embedding array<double>"


def run_negative_mining(spark, rows, every=10, **options):
    embeddings_df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    embeddings_df = embeddings_df.selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS score", "0 AS query"
    )
    return tuples(
        mine_hard_negatives(embeddings_df, F.col("vec_id") % every == 0, **options)
    )


def expected_hard_negatives(
    rows, every=10, positives=5, negatives=5, window_percent=(80, 100)
):
    rows = [
        (i, label, tuple(math.floor(256 * x) for x in vector))
        for i, label, vector in rows
        if None not in (i, label, vector)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    ]
    low, high = window_percent
    for anchor_id, anchor_label, vector in {row for row in rows if row[0] % every == 0}:
        ranked = sorted(
            (-sum(map(mul, vector, v)), i, label)
            for i, label, v in rows
            if i != anchor_id
        )
        negative_candidates = [
            (i, -s) for s, i, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in [
            (i, -s) for s, i, label in ranked if label == anchor_label
        ][:positives]:
            in_window = [
                (i, s)
                for i, s in negative_candidates
                if low * positive_score <= 100 * s <= high * positive_score
            ]
            for rank, (i, score) in enumerate(in_window[:negatives], 1):
                yield anchor_id, positive_id, rank, i, positive_score, score


def random_embeddings(count, dim, seed=1):
    rng = random.Random(seed)
    return [
        (i, rng.choice("abcd"), [rng.gauss(0, 0.1 + i % 3 / 10) for _ in range(dim)])
        for i in range(count)
    ]


def test_threshold_join_is_exact_and_prunes_candidates():
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(2100, 64)) * 0.95 ** np.arange(64)) * (
        rng.random((2100, 64)) < 0.7
    )
    matrix = np.floor(
        256 * matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).astype(np.int64)
    anchors = BandedVectors.of(matrix[:100])
    vectors = BandedVectors.of(matrix)
    scores = matrix[:100] @ matrix.T
    for thresholds in (
        np.zeros(100, np.int64),
        scores.min(axis=1),
        np.sort(scores)[:, -5],
    ):
        index = InvertedIndex(anchors, thresholds, vectors.norms.max())
        actual = {hit for batch in index.join(vectors) for hit in zip(*batch)}
        expected_pairs = np.argwhere(scores >= thresholds[:, None])
        assert actual == {
            (anchor, row, scores[anchor, row]) for anchor, row in expected_pairs
        }
    assert sum(len(posting_list) for posting_list, _ in index.postings) < 0.5 * 100 * 8
    assert len(index.candidates(vectors)[0]) < 0.2 * scores.size


@pytest.mark.parametrize("options", [{}, {"positives": 2, "window_percent": (0, 95)}])
def test_hard_negatives_match_brute_force(spark, configure, options):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    rows = random_embeddings(1500, 20)
    assert to_multiset(run_negative_mining(spark, rows, **options)) == to_multiset(
        expected_hard_negatives(rows, **options)
    )


def test_handles_heavily_duplicated_vector_with_multiple_anchor_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(negatives, "BLOCK_BYTES", 20_000)
    rows = [
        (i, label, [0.5] * 8 if i % 3 == 0 else v)
        for i, label, v in random_embeddings(600, 8)
    ]
    assert to_multiset(run_negative_mining(spark, rows)) == to_multiset(
        expected_hard_negatives(rows)
    )


def test_handles_edge_case_rows_ties_and_non_positive_scores(spark):
    rng = random.Random(2)
    rows = [
        (i, rng.choice("ab"), [rng.randint(-2, 2) / 256 for _ in "xy"])
        for i in range(-9, 12)
    ]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-1e300, 1.0],
    ]
    rows += [
        (i, "a", v)
        for i, v in enumerate([*invalid_vectors, [], [0.004], [0.01] * 3000], 20)
    ]
    rows += [
        (30, None, [1.0, 1.0]),
        (None, "a", [1.0, 1.0]),
        (31, "alone", [0.01, 0.0]),
    ]
    rows += [(32, "c", [0.01, 0.0]), (33, "c", [-0.01, 0.0]), rows[0], rows[1]]
    actual = run_negative_mining(spark, rows, every=1)
    assert to_multiset(actual) == to_multiset(expected_hard_negatives(rows, every=1))
    assert min(score for *_, score in actual) == 0


@pytest.mark.parametrize(
    "rows", [[], [(0, "a", [math.nan])], [(0, "a", []), (1, "b", [])]]
)
def test_returns_empty_when_no_valid_triplets_exist(spark, rows):
    assert run_negative_mining(spark, rows) == []


def test_hard_negatives_query_matches_reference_sql(spark, sample):
    actual = tuples(queries.hard_negatives(spark, sample))
    assert actual and to_multiset(actual) == to_multiset(
        run_sql(sample, "hard_negatives")
    )
