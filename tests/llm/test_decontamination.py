"""Tests for SimHash, the Hamming index and benchmark matching against brute-force references."""

import random
import re

from grantbook.llm import decontamination
from grantbook.llm.decontamination import (
    WINDOW_SIZES,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.llm.corpus import make_documents_df, make_random_text, with_edge_case_rows
from tests.support.tables import to_multiset, tuples

ITEMS_DDL = "item_id long, text string"


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def shingles_of(text):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_simhash_is_bitwise_majority_of_features(spark):
    rng = random.Random(1)
    features = [to_signed_int64(rng.getrandbits(64)) for _ in range(80)]
    windows = [(start, size, features) for start in range(9) for size in WINDOW_SIZES]
    windows_df = spark.createDataFrame(
        windows, "start int, size int, features array<long>"
    )
    for start, size, _, fingerprint in tuples(
        decontamination.with_simhash(windows_df, "start")
    ):
        votes = [
            sum(f >> bit & 1 for f in features[start : start + size])
            for bit in range(64)
        ]
        assert fingerprint == to_signed_int64(
            sum((2 * ones > size) << bit for bit, ones in enumerate(votes))
        )


def test_hamming_index_matches_all_fingerprints_within_radius(spark):
    rng = random.Random(2)
    target = rng.getrandbits(64)
    neighbors = {
        target ^ sum(1 << bit for bit in rng.sample(range(64), 9)) for _ in range(5000)
    }
    schema = "size int, fingerprint long"
    index_df = decontamination.build_hamming_index(
        spark.createDataFrame([(7, to_signed_int64(target))], schema), 9
    )
    probes_df = spark.createDataFrame(
        [(size, to_signed_int64(f)) for f in neighbors for size in (7, 11)], schema
    )
    matched_df = decontamination.with_block_keys(probes_df).join(
        index_df, "key", "left_semi"
    )
    assert set(tuples(matched_df, "size", "fingerprint")) == {
        (7, to_signed_int64(f)) for f in neighbors
    }


def test_hamming_index_deduplicates_identical_windows(spark):
    windows_df = spark.createDataFrame(
        [(7, 5)] * 100 + [(7, 4)], "size int, fingerprint long"
    )
    buckets = [
        sorted(b)
        for (b,) in tuples(decontamination.build_hamming_index(windows_df, 0), "bucket")
    ]
    assert sorted(buckets) == [[4], *[[4, 5]] * (decontamination.BLOCKS - 1), [5]]


def test_detects_copied_items_with_exact_containment_scores(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_INDEX_ENTRIES", 40_000)
    rng = random.Random(3)
    items = {length: make_random_text(length, length) for length in range(5, 65)}
    texts = []
    for length, item in [*items.items()] * 6:
        words, pos = item.split(), rng.randrange(length)
        variants = [
            words,
            words[: max(pos, length - 6)],
            [*words[:pos], "other", *words[pos + 1 :]],
        ]
        copy = " ".join(variants[len(texts) // len(items) % 3])
        texts.append(
            f"{make_random_text(-1, rng.randrange(12), 'xyz')} {copy} {make_random_text(-2, pos % 9, 'uvw')}"
        )
    shingles_by_item = {item_id: shingles_of(item) for item_id, item in items.items()}
    containment_scores = {
        (i, item_id): round(len(doc_shingles & item_shingles) / len(item_shingles), 9)
        for i, doc_shingles in enumerate(map(shingles_of, texts))
        for item_id, item_shingles in shingles_by_item.items()
    }
    expected = {
        (*pair, score) for pair, score in containment_scores.items() if score >= 0.8
    }
    partial_matches = {match for match in expected if match[2] < 1}

    benchmark_df = spark.createDataFrame(list(items.items()), ITEMS_DDL)
    actual = set(
        tuples(
            find_benchmark_matches(
                make_documents_df(spark, enumerate(texts)), benchmark_df
            )
        )
    )
    assert expected - partial_matches <= actual <= expected
    assert len(actual & partial_matches) >= 0.9 * len(partial_matches) > 100


def test_handles_edge_cases_templates_multiline_and_long_items(spark):
    template = make_random_text(1, 30)
    question = make_random_text(2, 12)
    long_item = make_random_text(3, 500)
    items = [(10 + i, f"{template}\n{make_random_text(10 + i, 5)}") for i in range(5)]
    items += [
        (1, f"{question}\n{make_random_text(4, 30)}"),
        (2, long_item),
        (3, long_item),
        (4, None),
        (5, "x"),
    ]
    texts = [
        question.upper().replace(" ", ", "),
        f"{make_random_text(5, 20_000)} {long_item[900:1800]}",
        template,
        items[0][1],
    ]
    rows = with_edge_case_rows(texts)
    hits = {0: (True, 1, 1, 1.0), 1: (True, 2, 2, 1.0), 3: (True, 1, 10, 1.0)}
    hits[[text for _, text in rows].index("x")] = (True, 1, 5, 1.0)
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows), spark.createDataFrame(items * 2, ITEMS_DDL)
    )
    assert to_multiset(tuples(flagged_df)) == to_multiset(
        (i, *hits.get(i, (False, 0, None, 0.0))) for i, _ in rows
    )


def test_ignores_shared_prompt_templates_of_any_length(spark, monkeypatch):
    templates = {length: make_random_text(length, length) for length in (30, 70, 300)}
    items = [
        (
            1000 * length + i,
            f"{template} {make_random_text(-1000 * length - i, 5 + i % 20)}",
        )
        for length, template in templates.items()
        for i in range(2 if length == 300 else 60)
    ]
    clean_texts = [
        f"{text} {make_random_text(i, i % 30, 'xyz')}"
        for text in templates.values()
        for i in range(40)
    ]
    rows = [
        *enumerate(clean_texts),
        *((item_id, f"well {text} then") for item_id, text in items[::11]),
    ]
    candidate_dfs = []
    original_candidates = decontamination._candidates

    def spy_candidates(*args):
        candidate_dfs.append(original_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(decontamination, "_candidates", spy_candidates)
    matches_df = find_benchmark_matches(
        make_documents_df(spark, rows), spark.createDataFrame(items, ITEMS_DDL)
    )
    assert sorted(tuples(matches_df)) == [
        (item_id, item_id, 1.0) for item_id, _ in items[::11]
    ]
    assert candidate_dfs[0].where(f"doc_id < {len(clean_texts)}").count() < len(
        clean_texts
    )


def test_matches_short_items_and_cjk_text_verbatim(spark):
    items = [
        "Quokka",
        "two words",
        "just three words",
        "and now four words",
        "法国的首都是哪里？",
    ]
    texts = [f"请回答{text}谢谢" for text in items] + [
        "quokkas: two more words, just three 法国的"
    ]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEMS_DDL)
    matches_df = find_benchmark_matches(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert sorted(tuples(matches_df)) == [(i, i, 1.0) for i in range(len(items))]


def test_deduplicates_matches_across_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_INDEX_ENTRIES", 20_000)
    pass_dfs = []
    original_settled = decontamination.settled

    def spy_settled(df):
        pass_dfs.append(original_settled(df))
        return pass_dfs[-1]

    monkeypatch.setattr(decontamination, "settled", spy_settled)
    item = make_random_text(1, 1000)
    matches_df = find_benchmark_matches(
        make_documents_df(spark, [(7, item)]),
        spark.createDataFrame([(1, item)], ITEMS_DDL),
    )
    assert list(map(tuples, [*pass_dfs, matches_df])) == [[(7, 1, 1.0)]] * 3


def test_handles_empty_inputs(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEMS_DDL)
    docs_df = make_documents_df(spark, [(1, make_random_text(1, 50))])
    assert tuples(flag_contaminated(docs_df, empty_benchmark_df), "n_items") == [(0,)]
    benchmark_df = spark.createDataFrame([(1, make_random_text(1, 50))], ITEMS_DDL)
    assert tuples(flag_contaminated(make_documents_df(spark, []), benchmark_df)) == []
