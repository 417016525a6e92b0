"""Test deobfuscation and toxicity scoring. All insults and obfuscations are synthetic test data."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantbook.llm import deobfuscation, queries
from grantbook.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import make_documents_df, with_edge_case_rows
from tests.support.tables import to_multiset, collect_dicts, tuples

LABEL_SCHEMA = "doc_id long, toxic int"
POLITE_WORDS = "you are a good and well read person who will see the café today".split()
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "you I D I O T, see": "you idiot see",
    "l.o.s.e.r": "loser",
    "stuuuupiddd": "stupid",
    "w0rthl3$$": "worthless",
    "l 0 0 s 3 r": "loser",
    "idiot!!!": "idiot",
    "a l o s e r": "a loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    words = [
        rng.choices(POLITE_WORDS, k=30) + rng.choices(INSULTS, k=i % 4 == 0)
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (0, 0),
        (401, 0),
        (402, None),
        (None, 1),
    ]
    docs_df = make_documents_df(spark, with_edge_case_rows(list(map(" ".join, words))))
    return train_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=300
    )


def test_restores_obfuscated_words_and_preserves_plain_words(model):
    cases = OBFUSCATIONS | {
        "Good, well-read CAFÉ (today) 2024!": "good well read café today",
        "": "",
    }
    assert model.restorer.restore(pa.array(list(cases))) == list(cases.values())


def test_character_model_retains_every_ngram(spark):
    words = ["common"] * 300_000 + ["quiz", "zebra", "café", "слово", "𐐨𐐩𐐪"]
    restorer = deobfuscation.train_restorer(
        make_documents_df(spark, [(1, " ".join(words)), (2, None)])
    )
    expected = Counter()
    for word, n in Counter(words).items():
        for length, start in product((3, 4, 5), range(len(word))):
            if len(ngram := f" {word} "[start : start + length]) == length:
                expected[ngram] += n
    assert {ngram: restorer.counts(ngram)[0] for ngram in expected} == expected
    assert restorer.counts(" cox") == (0, 300_000)
    # The first letter of the Russian word maps to the same model symbol as "c".
    assert restorer.counts(" cx") == (0, 300_002)


def test_obfuscated_insults_are_scored_as_toxic(spark, model):
    long_text = " ".join(POLITE_WORDS * 5000)
    rows = with_edge_case_rows(
        [*OBFUSCATIONS, f"{long_text} 1diot {long_text}", long_text, "a!" * 20_000]
    )
    scores = tuples(score_toxicity(make_documents_df(spark, rows), model))
    expected = [(i, i is None or i <= len(OBFUSCATIONS)) for i, _ in rows]
    assert to_multiset((i, score >= 0.3) for i, score in scores) == to_multiset(
        expected
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert tuples(score_toxicity(make_documents_df(spark, []), model)) == []


def test_padding_never_lowers_a_score(model):
    padded = [f"{text} {' '.join(POLITE_WORDS * 400)}" for text in OBFUSCATIONS]
    assert (
        model.score(pa.array(padded)) >= model.score(pa.array(list(OBFUSCATIONS)))
    ).all()


def test_document_score_is_max_window_score(model):
    def compute_margin(words):
        stems = Counter(f"{word} " for word in words)
        stems.update(word[:n] for word in words for n in range(4, 9) if n <= len(word))
        return model.bias + sum(
            w * math.sqrt(stems[stem]) for stem, w in model.weights.items()
        )

    rng = random.Random(3)
    vocabulary = [word for word in POLITE_WORDS if len(word) > 1] * 60 + INSULTS
    texts = [rng.choices(vocabulary, k=rng.randrange(1, 900)) for _ in range(40)]
    max_margins = [
        max(compute_margin(t[i : i + 300]) for i in range(0, len(t), 150))
        for t in texts
    ]
    expected = [1 / (1 + math.exp(-margin)) for margin in max_margins]
    assert list(model.score(pa.array(map(" ".join, texts)))) == pytest.approx(
        expected, rel=1e-9
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [(i, 1) for i in range(40) if zlib.crc32(b"%d" % i) % 4 == 2]
    make_documents_df(spark, [(i, "idiot") for i in range(40)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(held_out, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert held_out
    assert set(tuples(queries.toxicity_scores(spark, str(tmp_path)), "score")) == {
        (0.0,)
    }


def test_viterbi_finds_minimum_cost_decoding(model):
    def compute_ngram_cost(words):
        ngrams = (
            f" {w} "[max(0, end - 5) : end]
            for w in words
            for end in range(2, len(w) + 3)
        )
        return sum(map(model.restorer._cost, ngrams))

    rng = random.Random(2)
    random_inputs = ["".join(rng.choices("lo0$e3r. ", k=6)) for _ in range(200)]
    for observed in ["1d10t", "$tup!d", *random_inputs]:
        min_costs = defaultdict(lambda: math.inf)
        for path in product(*deobfuscation._lattice(" ", observed, closes=True)):
            words = tuple("".join(candidate for candidate, _ in path).split())
            min_costs[words] = min(
                min_costs[words],
                sum(cost for _, cost in path) + compute_ngram_cost(words),
            )
        decoded = tuple(model.restorer._viterbi(" ", observed, closes=True).split())
        assert min_costs[decoded] == pytest.approx(min(min_costs.values()))


def test_held_out_f1_score(spark, sample):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pydict()
    ground_truth = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = collect_dicts(queries.toxicity_scores(spark, sample))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    outcomes = [
        (ground_truth.get(row["doc_id"]), row["predicted"])
        for row in rows
        if row["held_out"]
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        > 0.8
    )


def test_model_trained_on_empty_input_scores_zero(spark):
    empty_model = train_toxicity_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert tuples(
        score_toxicity(make_documents_df(spark, [(1, "1diot")]), empty_model)
    ) == [(1, 0.0)]
