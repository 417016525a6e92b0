"""Test difference-cover substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from grantbook.llm import queries, substrings
from grantbook.llm.frames import select_texts
from grantbook.llm.substrings import (
    DIFFERENCE_COVERS,
    DifferenceCover,
    drop_copied_substrings,
)
from tests.llm.corpus import (
    make_documents_df,
    make_random_text,
    run_sql,
    with_edge_case_rows,
    words_of,
)
from tests.support.tables import to_multiset, tuples


def expected_deduplicated_substrings(rows, min_words):
    def sliding_windows(text):
        words = words_of(text)
        return [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(text):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, w in enumerate(sliding_windows(text))
            if doc_id is not None and first_doc_ids[w] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(min_words)}
        text = text or ""
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        for span in reversed(spans):
            text = text[: words[span[0]].start()] + text[words[span[-1]].end() :]
        yield doc_id, text, len(words), len(removed), [
            (span[0], span[-1] + 1) for span in spans
        ]


def build_overlapping_corpus():
    """Build shuffled documents that share passages with lengths around the match threshold."""
    rng = random.Random(1)
    sources = [
        make_random_text(0, 400, "aébc").split(),
        make_random_text(1, 400).split(),
    ]
    for seed in range(2, 200):
        words = []
        for source in rng.choices(sources, k=3):
            start = rng.randrange(len(source) + 1)
            words += (
                source[start : start + rng.randrange(25, 120)]
                + make_random_text(seed, seed % 3).split()
            )
        sources.append(words)
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in sources]
    texts += [
        "ha " * 300,
        "ha " * 50,
        "a b c " * 40,
        "c a b " * 30,
        f"{make_random_text(9, 9000)} " * 2,
    ]
    texts += [" ".join(rng.choices("aaaaaaaaaaaaaaaaaaab", k=150)) for _ in range(40)]
    rng.shuffle(texts)
    return with_edge_case_rows([*texts, make_random_text(9, 20_000)])


def assert_matches_reference(spark, rows, min_words=50):
    deduplicated_df = drop_copied_substrings(make_documents_df(spark, rows), min_words)
    assert to_multiset(tuples(deduplicated_df)) == to_multiset(
        expected_deduplicated_substrings(rows, min_words)
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("min_words", [50, 41, 6, 1])
def test_matches_brute_force_reference(spark, configure, min_words):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    assert_matches_reference(spark, build_overlapping_corpus(), min_words)


def test_minimum_match_length_is_exact_at_every_alignment(spark):
    rows = []
    for left_offset in range(21):
        for right_offset in range(21):
            for length in (49, 50):
                passage = make_random_text(len(rows), length)
                rows += enumerate(
                    ["l " * left_offset + passage, "r " * right_offset + passage],
                    len(rows),
                )
    assert_matches_reference(spark, rows)


def test_common_passage_does_not_mask_longer_matches(spark):
    """The first document with the shared anchors has no 50-word match, but later documents do."""
    common_passage = make_random_text(0, 45)
    rows = [
        (
            i,
            f"{make_random_text(-i, i % 23)} {common_passage} {make_random_text(i // 2, 5)} x{i}",
        )
        for i in range(1, 300)
    ]
    assert_matches_reference(spark, rows)


def test_exact_duplicates_are_matched_once_and_extended_only_at_boundaries(spark):
    duplicates_df = select_texts(
        make_documents_df(spark, [(i, make_random_text(1, 2000)) for i in range(60)])
    )
    matches_df = substrings._find_matches(
        duplicates_df.selectExpr("*", "0L AS version"), DifferenceCover(50)
    )
    assert matches_df.count() == 59 * len(DIFFERENCE_COVERS[21])


def test_rows_with_same_id_are_not_deduplicated_against_each_other(spark):
    first = make_random_text(1, 60)
    second = make_random_text(2, 70)
    assert_matches_reference(
        spark, [(1, first), (2, f"a {first} {second}"), (2, second), (-5, f"{first} b")]
    )


def test_empty_input_returns_no_rows(spark):
    assert tuples(drop_copied_substrings(make_documents_df(spark, []))) == []


def test_digest_is_computed_from_retained_words(spark, tmp_path):
    rows = with_edge_case_rows(
        [make_random_text(1, 60), f" a\t\tb\n{make_random_text(1, 60)} \x0b c d "]
    )
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(words_of(text)).encode()).hexdigest(),
        )
        for doc_id, text, n_words, n_removed, _ in expected_deduplicated_substrings(
            rows, 50
        )
    ]
    assert to_multiset(
        tuples(queries.copied_substrings(spark, str(tmp_path)))
    ) == to_multiset(expected)


def test_sample_matches_sql_reference(spark, sample):
    actual = tuples(queries.copied_substrings(spark, sample))
    assert to_multiset(actual) == to_multiset(run_sql(sample, "copied_substrings"))
    assert any(n_removed for _, _, n_removed, _ in actual)
