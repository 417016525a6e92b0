"""Test quality signals against a Python reference and cutoffs against exact arithmetic."""

import random
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from grantbook.llm import quality
from tests.llm.corpus import (
    by_id,
    make_documents_df,
    make_random_text,
    with_edge_case_rows,
    words_of,
)
from tests.support.tables import to_multiset, collect_dicts, tuples

LABEL_SCHEMA = "doc_id long, quality int"


def expected_signals(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def exact_binomial_tail(hits, trials, probability=Fraction(1, 20)):
    terms = (
        comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(hits + 1)
    )
    return float(sum(terms))


def test_quality_signals_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é😀# ", "a\n", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    rows = with_edge_case_rows(
        [*texts, make_random_text(1, 30_000) + " again" * 20_000]
    )
    signals_df = quality.compute_quality_signals(make_documents_df(spark, rows, "lang"))
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [(i, *expected_signals(text)) for i, text in rows]
    assert to_multiset(tuples(signals_df, "doc_id", *columns)) == to_multiset(expected)


def test_binomial_tail_matches_exact_arithmetic(spark):
    cases = [(0, 0), (0, 59), (3, 200), (100, 3000), (11, 200)]
    tail = quality.binomial_tail(F.col("hits"), F.col("trials"), 0.05)
    actual = [
        p
        for (p,) in tuples(spark.createDataFrame(cases, "hits long, trials long"), tail)
    ]
    assert actual == pytest.approx(
        [*(exact_binomial_tail(*case) for case in cases[:-1]), 1], rel=1e-9
    )


def test_selects_certified_cutoff_with_fewest_errors(spark):
    rng = random.Random(2)
    stratum_sizes = {"clear": 400, "blurred": 900, "tiny": 20, None: 20}
    samples = [
        (
            stratum,
            is_good,
            rng.lognormvariate(
                -1 if is_good else 2 if stratum == "clear" else -0.5, 0.5
            ),
        )
        for stratum, size in stratum_sizes.items()
        for is_good in [1, 0] * size
    ]
    rows = [(i, *row, False) for i, row in enumerate(samples)]
    schema = (
        "doc_id long, stratum string, quality int, severity double, base_failed boolean"
    )
    signals_df = spark.createDataFrame(rows * 2, schema)
    cutoffs_df = quality.certify_cutoffs(signals_df, signals_df, 0.05, 0.05)
    actual = {row["stratum"]: row for row in collect_dicts(cutoffs_df)}

    assert actual.keys() == {"clear", "blurred", None}
    assert (actual[None]["n_good"], actual[None]["cutoff"]) == (40, None)
    for stratum in ("clear", "blurred"):
        error_counts, certified = {}, []
        for cutoff in quality.CUTOFFS:
            errors_by_label = Counter(
                label
                for s, label, severity in samples
                if s == stratum and (severity > cutoff) == label
            )
            error_counts[cutoff] = errors_by_label.total()
            if errors_by_label[1] < 50 and exact_binomial_tail(
                errors_by_label[1], stratum_sizes[stratum]
            ) <= 0.05 / len(stratum_sizes):
                certified.append(cutoff)
        selected = actual[stratum]["cutoff"]
        assert selected in certified and error_counts[selected] == min(
            map(error_counts.get, certified)
        )
        assert (error_counts[selected] > min(error_counts.values())) == (
            stratum == "blurred"
        )


def test_cutoff_ties_prefer_nearest_to_nominal_then_most_lenient(spark):
    rows = [
        ("wide", 1, 0.1),
        ("wide", 0, 99.0),
        ("high", 1, 1.9),
        ("high", 0, 99.0),
    ] * 300
    # Force a tie: one step below nominal rejects the bad document, and one above keeps the good one.
    rows += [("split", 1, 0.1)] * 300 + [("split", 0, 0.9), ("split", 1, 1.1)]
    schema = (
        "doc_id long, stratum string, quality int, severity double, base_failed boolean"
    )
    signals_df = spark.createDataFrame(
        [(i, *row, False) for i, row in enumerate(rows)], schema
    )
    cutoffs = tuples(
        quality.certify_cutoffs(signals_df, signals_df, 0.05, 0.05), "stratum", "cutoff"
    )
    assert dict(cutoffs) == {"wide": 1, "high": 2, "split": 2**0.25}


def test_rejects_unlabelled_low_quality_text_and_keeps_clean_text(spark):
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    langs = ["en"] * 300 + ["de", "fr", None] * 100
    rows = [
        (i, transforms[i % 5](make_random_text(i, 40)), lang)
        for i, lang in enumerate(langs)
    ]
    rows += [
        (600, None, "en"),
        (603, make_random_text(1, 40).upper(), "unseen"),
        (None, make_random_text(1, 40), "en"),
    ]
    labels = [(i, int(i % 5 < 3)) for i in range(0, 600, 2)] + [
        (1, None),
        (None, 0),
        (0, 0),
    ]
    docs_df = make_documents_df(spark, rows, "lang")
    evaluated_df = quality.evaluate_quality(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    expected = {i: (i % 5 < 3,) for i in range(600)} | {
        600: (False,),
        603: (False,),
        None: (True,),
    }
    assert by_id(evaluated_df, "kept") == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, make_random_text(1, 40).upper(), "en")]], ids=["empty", "one"]
)
def test_applies_only_base_rules_without_labels(spark, rows):
    evaluated_df = quality.evaluate_quality(
        make_documents_df(spark, rows, "lang"), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert tuples(evaluated_df, "cutoff", "kept") == [(None, True)] * len(rows)
