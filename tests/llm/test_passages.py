"""Tests for sparse suffix array passage deduplication against a brute-force sliding window."""

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from grantbook.llm import passages
from grantbook.llm.passages import drop_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    make_random_text,
    with_edge_case_rows,
    words_of,
)
from tests.support.tables import to_multiset, tuples


def expected_deduplicated_passages(rows, min_words):
    positions_by_window = defaultdict(set)
    for i, text in rows:
        words = words_of(text) if i is not None else []
        for start in range(len(words) - min_words + 1):
            positions_by_window[tuple(words[start : start + min_words])].add((i, start))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for positions in (
        sorted(positions)
        for positions in positions_by_window.values()
        if len(positions) > 1
    ):
        for covered, occurrences in ((repeated, positions), (removed, positions[1:])):
            for i, start in occurrences:
                covered[i].update(range(start, start + min_words))
    for i, text in rows:
        text = text or ""
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        segments = groupby(range(len(words)), removed[i].__contains__)
        removed_runs = [list(run) for is_removed, run in segments if is_removed]
        for run in reversed(removed_runs):
            text = text[: words[run[0]].start()] + text[words[run[-1]].end() :]
        spans = [(run[0], run[-1] + 1) for run in removed_runs]
        yield i, text, len(words), len(repeated[i]), len(removed[i]), spans


def build_corpus():
    """Build texts from slices of seed texts and earlier texts, with slice lengths near the minimum passage length."""
    rng = random.Random(1)
    sources = [
        make_random_text(0, 400, "aébc").split(),
        make_random_text(1, 400).split(),
    ]
    for seed in range(2, 120):
        words = []
        for source in rng.choices(sources, k=3):
            start = rng.randrange(len(source) + 1)
            words += (
                source[start : start + rng.randrange(30, 110)]
                + make_random_text(seed, seed % 3).split()
            )
        sources.append(words)
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in sources]
    rng.shuffle(texts)
    boundary_texts = [
        make_random_text(500, 50),
        f"x {make_random_text(500, 50)} y",
        make_random_text(501, 49),
        f"x {make_random_text(501, 49)} y",
    ]
    periodic_texts = ["ha " * 300, "a b c " * 40, f"{make_random_text(9, 9000)} " * 2]
    return with_edge_case_rows([*texts, *boundary_texts, *periodic_texts])


@pytest.mark.parametrize(("min_words", "bucket_size"), [(50, 1000), (50, 4), (7, 1000)])
def test_passage_deduplication_matches_brute_force(
    spark, configure, min_words, bucket_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    deduplicated_df = drop_repeated_passages(
        make_documents_df(spark, build_corpus()), min_words, bucket_size
    )
    assert to_multiset(tuples(deduplicated_df)) == to_multiset(
        expected_deduplicated_passages(build_corpus(), min_words)
    )


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    original_in_buckets = passages._in_buckets
    max_bucket_sizes = []

    def spy_in_buckets(*args):
        for entries_df in original_in_buckets(*args):
            max_bucket_sizes.append(
                max(n for _, n in tuples(entries_df.groupBy("head").count()))
            )
            yield entries_df

    monkeypatch.setattr(passages, "_in_buckets", spy_in_buckets)
    rows = [
        (
            i,
            f"{make_random_text(i, 20)} {make_random_text(0, 55)} {make_random_text(1000 + i % 7, 20)}",
        )
        for i in range(1, 600)
    ]
    deduplicated_df = drop_repeated_passages(
        make_documents_df(spark, rows), bucket_size=40
    )
    assert to_multiset(tuples(deduplicated_df)) == to_multiset(
        expected_deduplicated_passages(rows, 50)
    )
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) < 80


def test_rows_with_duplicate_ids_have_independent_spans(spark):
    rows = [
        (1, make_random_text(1, 60)),
        (2, f"a {make_random_text(1, 60)}"),
        (2, make_random_text(2, 70)),
    ]
    actual = tuples(
        drop_repeated_passages(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert to_multiset(actual) == to_multiset([rows[0], (2, "a "), rows[2]])


def test_distinguishes_words_with_partial_hash_collision(spark):
    rows = [
        (i, f"{make_random_text(i // 2, 49)} {('w251363', 'w14803')[i % 2]}")
        for i in range(20)
    ]
    assert set(
        tuples(
            drop_repeated_passages(make_documents_df(spark, rows)), "n_repeated_words"
        )
    ) == {(0,)}


def test_handles_empty_input(spark):
    assert tuples(drop_repeated_passages(make_documents_df(spark, []))) == []
