"""Tests that the SQL lookup functions match their Python equivalents."""

import re

import pytest

from grantbook import Catalog
from grantbook.cli import ENTRY_POINTS
from grantbook.operators.lookups import routines, search
from grantbook.operators.reports.views import register_views
from grantbook.sources.requests import read_requests
from tests.support.metrics import plan
from tests.support.tables import (
    to_multiset,
    make_request,
    read_tables,
    tuples,
    write_tables,
)
from tests.test_search import FILTER_COMBINATIONS, PATTERNS, expected_hits

EMPLOYEE_QUERIES = [
    "get_employee_details",
    "get_employee_resources",
    "get_shared_resources",
]
SEARCHES = FILTER_COMBINATIONS + [{"search_text": text} for text in [*PATTERNS, ""]]


@pytest.fixture(scope="module")
def folder(spark, crowd, tmp_path_factory):
    """Write and register the generated dataset, with one request per employee lookup and search."""
    calls = [
        (name, {"employee_id": i})
        for name in EMPLOYEE_QUERIES
        for i in [None, *range(100)]
    ]
    calls = [("search_resources", filters) for filters in SEARCHES] + calls
    requests = [
        make_request(i, name, **arguments) for i, (name, arguments) in enumerate(calls)
    ]
    tables = {**read_tables(crowd), "requests": requests}
    folder = write_tables(tmp_path_factory.mktemp("asked"), **tables)
    register_views(Catalog.open(spark, folder))
    read_requests(spark, folder).createOrReplaceTempView("journal")
    return folder


@pytest.mark.parametrize(
    "name", [name for name in routines.ROUTINES if name != "search_resources"]
)
def test_sql_lookup_matches_python_lookup(spark, folder, name):
    parameter = routines.ROUTINES[name].parameters.partition(" ")[0]
    ids_subquery = f"(SELECT employee_id AS id FROM journal WHERE operation = '{EMPLOYEE_QUERIES[0]}')"
    from_clause = (
        f"{ids_subquery}, LATERAL {name}({parameter} => id)"
        if parameter
        else f"{name}()"
    )
    actual_df = spark.sql(f"SELECT result.* FROM {from_clause} AS result")
    expected_df = ENTRY_POINTS[name](spark, folder).drop("request_id")
    assert actual_df.dtypes == expected_df.dtypes
    assert to_multiset(tuples(actual_df)) == to_multiset(tuples(expected_df)) != {}


def test_sql_search_supports_all_filter_combinations(spark, folder):
    arguments = ", ".join(f"{name} => j.{name}" for name in reversed(search.FILTERS))
    actual_df = spark.sql(f"""SELECT request_id, hit.resource_id
        FROM (SELECT * FROM journal WHERE operation = 'search_resources') AS j,
            LATERAL search_resources({arguments}) AS hit
        ORDER BY request_id, created_at DESC NULLS FIRST, resource_id""")
    expected = [
        (i, key)
        for i, filters in enumerate(SEARCHES)
        for key in expected_hits(**filters)
    ]
    assert tuples(actual_df) == expected


@pytest.mark.parametrize(
    "arguments",
    [
        "search_text => 'G_IDE', category_id => 1",
        "tag_id => NULL, category_id => 1, created_to => NULL, search_text => 'G_IDE'",
        "'G_IDE', 1",
    ],
)
def test_sql_search_accepts_named_positional_and_omitted_arguments(
    spark, folder, arguments
):
    expected_df = search.search(Catalog.open(spark, folder), "guide", category_id=1)
    actual_df = spark.sql(f"SELECT * FROM search_resources({arguments})")
    assert actual_df.dtypes == expected_df.dtypes
    assert to_multiset(tuples(actual_df)) == to_multiset(tuples(expected_df)) != {}


def test_constant_arguments_are_pushed_down(spark, folder, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    query_plan = plan(
        spark.sql(
            "SELECT * FROM search_resources('guide', tag_id => 12, owner_id => 7)"
        )
    )
    assert "EqualTo(owner_id,7)" in query_plan and "EqualTo(term_id,12)" in query_plan
    assert not re.search(r"Join.*content", query_plan)
    assert "content" not in plan(
        spark.sql("SELECT * FROM search_resources(tag_id => 12)")
    )
    assert "EqualTo(employee_id,5)" in plan(
        spark.sql("SELECT * FROM get_shared_resources(5)")
    )


def test_correlated_calls_are_planned_as_equi_joins(spark, folder, as_on_a_cluster):
    query_plan = plan(routines.compute_control_totals(spark))
    assert not re.findall("(?:CartesianProduct|NestedLoopJoin|Window).*", query_plan)
