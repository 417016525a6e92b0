"""Tests for resource search against a pure Python reference implementation."""

import random
import re
from datetime import datetime
from itertools import combinations, product

import pytest

from grantbook import Catalog, read_requests
from grantbook.operators.lookups import ngrams, search
from grantbook.operators.lookups.queries import search_resources
from grantbook.plans.joins import union_all
from tests.support.crowd import generate_tables
from tests.support.tables import make_request, tuples, write_tables

TABLES = generate_tables(seed=1, requests=0)
FILTER_VALUES = {
    "search_text": "GUIDE",
    "category_id": 1,
    "tag_id": 12,
    "owner_id": TABLES["resources"][0]["owner_id"],
    "created_from": datetime(2023, 1, 1),
    "created_to": datetime(2024, 4, 1, 2, 0),
}
FILTER_COMBINATIONS = [
    dict(subset) for n in range(7) for subset in combinations(FILTER_VALUES.items(), n)
]
PATTERNS = [
    "ПЛАН",
    "50%",
    "a_b",
    "a\\b",
    "x_y",
    "(q.*)",
    "q..",
    "é",
    "g%план",
    "%",
    "_" * 12,
    "'",
]
PATTERNS += ["${spark.app.name}", "guide${unset}"]


def expected_hits(search_text=None, **filters):
    wildcards = {"%": ".*", "_": "."}
    regex = "".join(
        wildcards.get(c) or re.escape(c) for c in (search_text or "").lower()
    )
    employee_ids = {row["employee_id"] for row in TABLES["employees"]}
    links = {
        (r["resource_id"], r["kind"], r["term_id"]) for r in TABLES["resource_terms"]
    }
    hits = []
    for key, title, owner, created, _ in (row.values() for row in TABLES["resources"]):
        versions = [
            row for row in TABLES["resource_versions"] if row["resource_id"] == key
        ]
        contents = [row["content"] or "" for row in versions]
        filter_matches = {
            "category_id": (key, "category", filters.get("category_id")) in links,
            "tag_id": (key, "tag", filters.get("tag_id")) in links,
            "owner_id": owner == filters.get("owner_id"),
            "created_from": created and created >= filters.get("created_from", created),
            "created_to": created and created <= filters.get("created_to", created),
        }
        matches_text = any(
            re.search(regex, text.lower(), re.DOTALL) for text in [title, *contents]
        )
        if (
            owner in employee_ids
            and matches_text
            and all(filter_matches[name] for name in filters)
        ):
            hits.append((created or datetime.max, -key))
    return [-key for _, key in sorted(hits, reverse=True)]


def assert_batch_search_results(spark, folder, searches):
    requests = [
        make_request(i, "search_resources", **filters)
        for i, filters in enumerate(searches)
    ]
    actual_df = search_resources(
        spark, write_tables(folder, **{**TABLES, "requests": requests})
    )
    expected = [
        (i, position, key)
        for i, filters in enumerate(searches)
        for position, key in enumerate(expected_hits(**filters), 1)
    ]
    assert (
        sorted(tuples(actual_df, "request_id", "position", "resource_id")) == expected
    )


def test_batch_search_supports_all_filter_combinations(spark, tmp_path):
    assert sum(bool(expected_hits(**filters)) for filters in FILTER_COMBINATIONS) > 32
    assert_batch_search_results(spark, tmp_path, FILTER_COMBINATIONS)


def test_batch_search_with_text_patterns_only(spark, tmp_path):
    assert_batch_search_results(
        spark, tmp_path, [{"search_text": text} for text in PATTERNS]
    )


@pytest.mark.parametrize("texts", [128, 129, 5000])
def test_unmatched_search_texts_produce_no_candidates(spark, tmp_path, texts):
    requests = [
        make_request(i, "search_resources", search_text=f"guide no {i}")
        for i in range(texts)
    ]
    folder = write_tables(tmp_path, **{**TABLES, "requests": requests})
    _, searches, kinds = search._deduplicate_searches(read_requests(spark, folder))
    assert search._candidates(Catalog.open(spark, folder), searches, kinds).isEmpty()
    assert search._find_text_hits(Catalog.open(spark, folder), searches)[1] == 0


def test_ngram_search_matches_literals_of_varying_lengths(spark, as_on_a_cluster):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab я🙂\n", k=length)) for length in [*range(150), 50_000]
    ]
    literals = [
        text[:length] for length in range(1, 14) for text in rng.sample(texts[1:], 20)
    ]
    literals += ["".join(rng.choices("abc ", k=rng.randint(1, 12))) for _ in range(200)]
    literals += texts[-2:]
    patterns_df = spark.createDataFrame(
        list(enumerate(literals)), "literal_id long, literal string"
    )
    matches_df = ngrams.find_pattern_matches(
        spark.createDataFrame(
            list(enumerate([*texts, None])), "text_id long, text string"
        ),
        patterns_df.selectExpr("*", "string(NULL) AS regex"),
    )
    pairs = product(enumerate(texts), enumerate(literals))
    assert set(tuples(matches_df)) == {
        (i, j) for (i, text), (j, literal) in pairs if literal in text
    }


def test_candidate_positions_are_pruned_by_rarest_ngram(spark):
    phrase_expr = "binary('the user guide no ' || (id + 1000) || ' for all staff')"
    texts_df = spark.range(2000).selectExpr("id AS text_id", f"{phrase_expr} AS bytes")
    literals_df = spark.range(1000, 3000).selectExpr(
        "id AS literal_id", f"{phrase_expr} AS literal"
    )
    positions = tuples(
        ngrams.find_candidate_positions(
            texts_df, literals_df.selectExpr("*", "string(NULL) AS regex")
        )
    )
    assert {(i, i, 1) for i in range(1000, 2000)} <= set(positions) and len(
        positions
    ) < 10 * 2000


def test_batch_search_with_many_patterns_for_one_owner(
    spark, tmp_path, as_on_a_cluster
):
    texts = [f"{a}%{b}" for a in PATTERNS for b in PATTERNS]
    searches = [
        {"owner_id": FILTER_VALUES["owner_id"], "search_text": text} for text in texts
    ]
    assert_batch_search_results(spark, tmp_path, searches)


def test_single_searches_match_reference(spark, crowd):
    catalog = Catalog.open(spark, crowd)
    searches = FILTER_COMBINATIONS[:8] + FILTER_COMBINATIONS[-7:]
    searches += [{"search_text": text} for text in PATTERNS]
    actual_df = union_all(
        search.search(catalog, **filters).selectExpr(f"{i} AS i", "resource_id")
        for i, filters in enumerate(searches)
    )
    expected = [
        (i, key)
        for i, filters in enumerate(searches)
        for key in expected_hits(**filters)
    ]
    assert sorted(tuples(actual_df)) == sorted(expected)
    assert [
        key for (key,) in tuples(search.search(catalog), "resource_id")
    ] == expected_hits()


def test_many_wildcards_avoid_catastrophic_backtracking(catalog_of):
    catalog = catalog_of(
        employees=[(1, "A", "B")],
        resources=[(1, "Long", 1), (2, "Longer", 1)],
        resource_versions=[
            (1, 1, "v", "a" * 200_000, 1),
            (2, 2, "v", "a" * 200_000 + "0", 1),
        ],
    )
    assert tuples(search.search(catalog, "a%a%a%a%a%a%0"), "resource_id") == [(2,)]
