"""Tests for lexical search with sketch-based pruning against brute-force scoring."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from grantbook.llm import lexical_search, queries
from grantbook.llm.lexical_search import Shelf, TermVectors, build_index, search
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    make_random_text,
    run_sql,
    with_edge_case_rows,
)
from tests.support.tables import to_multiset, tuples

ITEMS_DDL = "item_id long, text string, score string"
VOCABULARY = make_random_text(0, 3000, "abcdeÉFG1").split()


def make_zipfian_text(seed, length):
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, weights, k=length)
    return "".join(word + rng.choice(" ,_\n") for word in words)


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or "")
    )


def expected_rankings(rows, items, k):
    docs = [
        (i, Counter(extract_terms(text)))
        for i, text in rows
        if i is not None and extract_terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)

    def compute_bm25(terms, counts):
        length_norm = 25 + 75 * counts.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in terms
        )

    for item_id, text in set(items):
        terms = extract_terms(text)
        ranked = sorted((-compute_bm25(terms, counts), i) for i, counts in docs)[:k]
        yield from (
            (item_id, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1) if s < 0
        )


def asked(spark, items):
    return spark.createDataFrame([(*item, "clash") for item in items], ITEMS_DDL)


@pytest.mark.parametrize(("k", "block_bytes"), [(10, 1 << 20), (1, 15_000)])
def test_search_matches_brute_force(spark, configure, monkeypatch, k, block_bytes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    texts = [make_zipfian_text(i, 1 + i % 120) for i in range(300)] + [
        make_zipfian_text(1, 20_000)
    ]
    rows = with_edge_case_rows([*texts, *[texts[60]] * 40, "É é", "the_END9[x]"])
    items = [(i, make_zipfian_text(-i, 1 + i % 9)) for i in range(280)] + list(
        enumerate(EDGE_CASE_TEXTS, 300)
    )
    items += [
        (400, texts[60]),
        (400, texts[60]),
        (400, "é end9"),
        (None, make_zipfian_text(2, 9000)),
    ]
    results_df = search(
        build_index(make_documents_df(spark, rows)), asked(spark, items), k
    )
    assert to_multiset(tuples(results_df)) == to_multiset(
        expected_rankings(rows, items, k)
    )


def test_upper_bounds_hold_and_prune_most_documents(spark, monkeypatch):
    index = build_index(
        make_documents_df(
            spark, [(i, make_zipfian_text(i, 20 + i % 300)) for i in range(1500)]
        )
    )
    batches = index.entries.toArrow().combine_chunks().to_batches()
    term_counts = TermVectors.count(
        pa.array([make_zipfian_text(-i, 30) for i in range(20)])
    )
    query_vectors = replace(term_counts, values=term_counts.values * 1000)
    index_batch = Shelf(batches[0])
    query_indices, doc_indices = np.indices((20, 1500)).reshape(2, -1)
    exact_scores = index_batch.scores(query_vectors, query_indices, doc_indices)
    assert (
        exact_scores.any()
        and (
            index_batch.upper_bounds(query_vectors, range(20)).ravel() >= exact_scores
        ).all()
    )

    rescored, original_scores = [], Shelf.scores
    monkeypatch.setattr(
        Shelf,
        "scores",
        lambda *args: rescored.extend(args[2]) or original_scores(*args),
    )
    lexical_search._search_task(10, query_vectors, iter(batches))
    assert len(rescored) < 0.1 * len(exact_scores)


def test_handles_empty_inputs(spark):
    index = build_index(make_documents_df(spark, [(1, "a b")]))
    query_df = asked(spark, [(1, "a")])
    assert tuples(search(index, asked(spark, []))) == []
    assert tuples(search(index, asked(spark, [(1, None)]))) == []
    assert (
        tuples(search(build_index(make_documents_df(spark, [(1, None)])), query_df))
        == []
    )
    results_df = search(build_index(make_documents_df(spark, [])), query_df)
    assert results_df.isEmpty()
    assert [dtype for _, dtype in results_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_benchmark_search_query_matches_reference_sql(spark, sample):
    actual = tuples(queries.benchmark_search(spark, sample))
    assert actual and to_multiset(actual) == to_multiset(
        run_sql(sample, "benchmark_search")
    )
