"""Tests for line deduplication against pure-Python and SQL references."""

import random
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest

from grantbook.llm import frames, lines, queries
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_random_text,
    with_edge_case_rows,
)
from tests.support.tables import to_multiset, tuples


def key_of(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def expected_deduplicated_lines(rows, select_canonical_id):
    doc_ids_by_key = defaultdict(set)
    for i, text in rows:
        for key in map(key_of, (text or "").split("\n")):
            doc_ids_by_key[key] |= {i} - {None} if len(key) >= 20 else set()
    canonical_ids = {
        key: select_canonical_id(ids)
        for key, ids in doc_ids_by_key.items()
        if len(ids) >= 3
    }
    for i, text in rows:
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in doc_lines
            if i is None or canonical_ids.get(key_of(line), i) == i
        ]
        yield i, "\n".join(retained_lines), len(doc_lines), len(doc_lines) - len(
            retained_lines
        )


def build_corpus():
    rng = random.Random(1)
    shared_lines = [make_random_text(i, 6) for i in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 2
    formatters = [str, str.upper, " \t{}\r".format, " {}".format]
    texts = [
        "\n".join(rng.choice(formatters)(s) for s in rng.choices(shared_lines, k=6))
        for _ in range(80)
    ]
    texts.append("\n".join([shared_lines[0], make_random_text(-1, 9)] * 20_000))
    return [*with_edge_case_rows(texts), (1, texts[2])]


@pytest.mark.parametrize(
    ("rules", "keeper", "broadcast_bytes"),
    [({}, min, 2**20), ({"keep": "largest", "max_filter_bytes": 8}, max, 0)],
    ids=["small corpus", "corpus that outgrows every bound"],
)
def test_line_deduplication_matches_brute_force(
    spark, monkeypatch, as_on_a_cluster, rules, keeper, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    deduplicated_df = lines.drop_repeated_lines(
        make_documents_df(spark, build_corpus()), **rules
    )
    assert to_multiset(tuples(deduplicated_df)) == to_multiset(
        expected_deduplicated_lines(build_corpus(), keeper)
    )


def test_duplicate_candidates_have_low_false_positive_rate(spark):
    rows = [
        (i, f"{make_random_text(i, 9)}\n{make_random_text(-1 - i // 2, 10, 'xyz')}")
        for i in range(2000)
    ]
    candidates_df = lines.suspected_repeats(
        frames.select_texts(make_documents_df(spark, rows)), 20, 2**20
    )
    line_numbers = [line for (line,) in tuples(candidates_df, "line")]
    assert line_numbers.count(1) == 2000 and line_numbers.count(0) < 40


def test_unique_lines_do_not_saturate_broadcast_filter(spark):
    def make_text(i):
        unique_lines = (f"{i:020} {n}" for n in range(500))
        return "\n".join([f"a header that two share {i // 2}", *unique_lines])

    texts_df = frames.select_texts(
        make_documents_df(spark, [(i, make_text(i)) for i in range(200)])
    )
    line_numbers = [
        line for (line,) in tuples(lines.suspected_repeats(texts_df, 20, 1024), "line")
    ]
    assert line_numbers.count(0) == 200 and len(line_numbers) < 1000


def test_preserves_other_columns_and_null_texts(spark):
    footer = "All rights reserved here"
    rows = [(1, f"a\n{footer}"), (2, f"{footer}\nb"), (3, footer), (4, None)]
    deduplicated_df = lines.without_repeated_lines(make_documents_df(spark, rows))
    assert to_multiset(tuples(deduplicated_df)) == to_multiset(
        tuples(make_documents_df(spark, [rows[0], (2, "b"), (3, ""), rows[3]]))
    )
    assert tuples(lines.drop_repeated_lines(make_documents_df(spark, []))) == []


def test_repeated_lines_query_matches_reference_sql(spark, sample):
    statement = (
        Path(queries.__file__).parent / "sql" / "repeated_lines.sql"
    ).read_text()
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = connection.sql(statement).fetchall()
    assert to_multiset(tuples(queries.repeated_lines(spark, sample))) == to_multiset(
        expected
    )
