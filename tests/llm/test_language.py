"""Tests for language identification on held-out documents and synthetic languages."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from grantbook.llm import queries
from grantbook.llm.language import identify_languages, train_language_model
from grantbook.llm.lexicon import ngram_counts, word_counts
from tests.llm.corpus import make_documents_df, make_random_text
from tests.support.tables import to_multiset, collect_dicts, tuples


def test_held_out_accuracy(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    true_labels = dict(zip(table["doc_id"], table["lang"]))
    rows = collect_dicts(queries.language_predictions(spark, sample))
    held_out = [row for row in rows if row["held_out"]]
    assert sorted(row["doc_id"] for row in rows) == sorted(true_labels)
    assert {r["doc_id"] for r in held_out} == {
        i for i in true_labels if not zlib.crc32(b"%d" % i) % 5
    }
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) > 0.97 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in rows)


def extract_features(word, length):
    """Return the word's character n-grams, or the whole word when length is 0."""
    text = f" {word} " if length > 1 else word
    return (
        [text[i : i + length] for i in range(len(text) - length + 1)]
        if length
        else [word]
    )


def compute_reference_scores(rows):
    counts, totals = Counter(), Counter()
    for _, text, label in (row for row in rows if row[2]):
        for length in range(6):
            features = [
                f for word in text.split() for f in extract_features(word, length)
            ]
            counts.update((label, length, feature) for feature in features)
            totals[label, length] += len(features)
    labels = sorted({label for label, _ in totals})

    def score_feature(length, feature):
        unseen_prob = 0.1 / max(totals[label, length] for label in labels)
        probs = (
            counts[label, length, feature] / totals[label, length] for label in labels
        )
        return [math.log((prob or unseen_prob) / unseen_prob) for prob in probs]

    def score_word(word):
        for length in (0, 5, 4, 3, 2, 1):
            if feature_scores := list(
                filter(
                    any,
                    (score_feature(length, f) for f in extract_features(word, length)),
                )
            ):
                return np.mean(feature_scores, axis=0)
        return np.zeros(len(labels))

    for i, text, _ in rows:
        logits = sum(map(score_word, text.split())) / math.sqrt(len(text.split()))
        confidence = 1 / np.exp(logits - logits.max()).sum()
        yield i, labels[logits.argmax()], pytest.approx(confidence, abs=1e-4)


@pytest.mark.parametrize("broadcast_gains", [0, 300, 1_000_000])
def test_scores_match_brute_force_for_any_broadcast_limit(spark, broadcast_gains):
    alphabets = {"x": "abcde", "y": "cdéfg", "z": "abfgж"}
    rows = [
        (-n, make_random_text(n, 200 * n, alphabets[label]), label)
        for n, label in enumerate("xyz", 1)
    ]
    rows += [
        (i, make_random_text(i, 1 + i % 3, "abcdeéfgжq"), None) for i in range(10, 200)
    ]
    rows.append((200, "qqq", None))
    docs_df = make_documents_df(spark, rows, "lang")
    actual = sorted(
        tuples(
            identify_languages(docs_df, train_language_model(docs_df), broadcast_gains)
        )
    )
    assert actual == sorted(compute_reference_scores(rows))
    assert actual[-1] == (200, "x", pytest.approx(1 / 3))


def test_adding_languages_preserves_existing_vocabulary(spark):
    rows = [
        (0, make_random_text(0, 5000), "big"),
        *((i, make_random_text(i, 5), f"tiny{i}") for i in range(1, 101)),
    ]
    model = train_language_model(make_documents_df(spark, rows, "lang"))
    vocabulary = tuples(model.entries.where("length = 0 AND gains[0] > 0"), "feature")
    assert len(model.languages) == 101 and {word for (word,) in vocabulary} == set(
        rows[0][1].split()
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (i, make_random_text(i, 20), "seen" if zlib.crc32(b"%d" % i) % 5 else "held")
        for i in range(30)
    ]
    make_documents_df(spark, rows, "lang").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = tuples(
        queries.language_predictions(spark, str(tmp_path)), "held_out", "lang_pred"
    )
    assert set(actual) == {(True, "seen"), (False, "seen")}


def test_ngram_counts_match_brute_force(spark):
    rows = [("a", "Été, été—ab1ab"), ("b", "ab")]
    texts_df = spark.createDataFrame(rows, "label string, text string")
    expected = Counter(
        (label, word[start : start + length])
        for label, word in [("a", " été "), ("a", " ab ")] * 2 + [("b", " ab ")]
        for length in (1, 2, 3)
        for start in range(len(word) - length + 1)
    )
    actual = tuples(ngram_counts(word_counts(texts_df), 3))
    assert to_multiset(actual) == to_multiset((*key, n) for key, n in expected.items())


def test_handles_edge_case_rows(spark):
    latin = make_random_text(1, 30_000, "abcdef")
    greek = make_random_text(2, 300, "αβγδ")
    rows = [(1, latin, "la"), (2, greek, "el"), (2, greek, "el"), (None, "ΓΑΒ", None)]
    rows += [
        (3, None, "la"),
        (4, "", None),
        (5, "12 + 😀", "digits"),
        (6, "fade", None),
    ]
    docs_df = make_documents_df(spark, rows, "lang")
    model = train_language_model(docs_df)
    assert model.languages == ["el", "la"]
    expected = zip(
        [row[0] for row in rows], ["la", "el", "el", "el", "und", "und", "und", "la"]
    )
    assert to_multiset(
        tuples(identify_languages(docs_df, model), "doc_id", "lang_pred")
    ) == to_multiset(expected)
    assert tuples(identify_languages(make_documents_df(spark, []), model)) == []


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(make_documents_df(spark, [], "lang"))
    assert tuples(
        identify_languages(make_documents_df(spark, [(1, "word")]), model)
    ) == [(1, "und", 0.0)]
