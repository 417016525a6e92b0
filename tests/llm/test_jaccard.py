"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantbook.llm import jaccard, shingle_sets
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_random_text,
    with_edge_case_rows,
    words_of,
)
from tests.support.tables import to_multiset, tuples


def get_shingles(text):
    words = words_of(ascii_lower(text or ""))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def expected_links(rows):
    shingles = {i: get_shingles(text) for i, text in rows if i is not None}
    pairs = ((i, j, shingles[i], shingles[j]) for i, j in combinations(shingles, 2))
    overlaps = ((i, j, len(x & y), len(x) + len(y)) for i, j, x, y in pairs if x and y)
    return [
        (i, j, n / (total_size - n))
        for i, j, n, total_size in overlaps
        if 100 * n >= 80 * (total_size - n)
    ]


def make_near_duplicate_corpus():
    """Build near-duplicate clusters by cumulative edits, so many pairs are close to the similarity threshold."""
    rng = random.Random(3)
    texts = [make_random_text(seed, rng.randrange(30, 120)) for seed in range(8)]
    for edit_index in range(220):
        words = rng.choice(texts).split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = [f"new{edit_index}"] * rng.randrange(2)
        texts.append(" ".join(words))
    rng.shuffle(texts)
    at_threshold = [make_random_text(50, length) for length in (14, 12, 10)]
    short_texts = ["a b", "A\tB\n", "b a", "É", "é"]
    return with_edge_case_rows(
        [
            *texts,
            *at_threshold,
            *short_texts,
            make_random_text(60, 20_000),
            make_random_text(60, 19_000),
        ]
    )


def assert_groups_equal_brute_force(spark, rows):
    component = {i: i for i, _ in rows}
    for i, j, _ in expected_links(rows):
        low, high = sorted((component[i], component[j]))
        component = {k: low if c == high else c for k, c in component.items()}
    expected = [(i, len(get_shingles(text)), component[i]) for i, text in rows]
    assert to_multiset(
        tuples(jaccard.group_near_duplicates(make_documents_df(spark, rows)))
    ) == to_multiset(expected)


@pytest.fixture
def compared(monkeypatch):
    """Record the candidate pairs whose shingle sets are fetched for exact verification."""
    compared_pairs = []
    original_verified = jaccard._SimilarityJoin.verified

    def spy_verified(join, pairs_df):
        compared_pairs.extend(map(frozenset, tuples(pairs_df)))
        return original_verified(join, pairs_df)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verified", spy_verified)
    return compared_pairs


def test_groups_match_brute_force(spark, configure, as_on_a_cluster):
    configure({shingle_sets.PART_BYTES_CONF: "40000"})
    assert_groups_equal_brute_force(spark, make_near_duplicate_corpus())


def test_comparison_count_is_bounded_for_shared_paragraphs(spark, compared):
    rng = random.Random(4)
    paragraphs = [make_random_text(seed, 40) for seed in range(14)]
    rows = [(i, "\n".join(rng.sample(paragraphs, 5))) for i in range(900)]
    assert_groups_equal_brute_force(spark, rows)
    assert len(compared) < 10 * len(rows)


def test_representative_pairs_cover_all_similar_pairs(spark):
    rows = make_near_duplicate_corpus()
    pairs_df, members_df = jaccard.find_similar_pairs(make_documents_df(spark, rows))
    representative = dict(tuples(members_df))
    expected = {
        (*sorted((representative[i], representative[j])), similarity)
        for i, j, similarity in expected_links(rows)
    }
    assert all((a == b) == (similarity == 1) for a, b, similarity in expected)
    assert to_multiset(tuples(pairs_df)) == to_multiset(
        pair for pair in expected if pair[2] < 1
    )


def test_comparison_count_is_bounded_for_large_near_duplicate_cluster(spark, compared):
    words = make_random_text(1, 150).split()
    rows = [
        (i, " ".join([*words[: i % 150], f"w{i}", *words[i % 150 + 1 :]]))
        for i in range(600)
    ]
    groups_df = jaccard.group_near_duplicates(make_documents_df(spark, rows))
    assert tuples(groups_df, "component_id") == [(0,)] * 600
    assert len(compared) == len(set(compared)) < 5 * 600


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(1, 12))
def test_suffix_filter_has_no_false_negatives(x, y, min_overlap):
    overlap = jaccard.overlap_if_enough(
        np.array(sorted(x)), np.array(sorted(y)), min_overlap
    )
    assert overlap == len(x & y) or (overlap == 0 and len(x & y) < min_overlap)


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 2**64 - 1)), st.sets(st.integers(0, 2**64 - 1)))
def test_signature_hamming_distance_is_bounded_by_symmetric_difference(x, changes):
    a, b = (
        shingle_sets.signature(np.array([*hashes], np.uint64))
        for hashes in (x, x ^ changes)
    )
    assert np.unpackbits((a ^ b).view(np.uint8)).sum() <= len(changes)


def test_handles_empty_input(spark):
    assert tuples(jaccard.group_near_duplicates(make_documents_df(spark, []))) == []
