"""Test that every query with reference SQL matches the result computed by DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import pairwise

import pytest

from grantbook.cli import ENTRY_POINTS
from grantbook.schema import TABLES
from tests.support.settings import CLUSTER_LIKE_CONF, session_settings
from tests.support.tables import SQL, to_multiset, collect_dicts, run_sql

# Generated IDs have no fixed expected values. Maps query -> {result column: table}.
GENERATED_ID_COLUMNS = {
    "add_departments": {"new_id": "departments"},
    "add_employee": {"new_id": "employees"},
    "grant_resource_access": {"new_id": "resource_access"},
    "add_access_restriction": {"new_id": "access_restrictions"},
    "add_resource": {"new_id": "resources"},
    "create_resource_version": {"new_id": "resource_versions"},
    "add_comment": {"new_id": "resource_comments"},
    "attach_file": {"new_id": "resource_files"},
    "create_category": {"new_id": "catalog_terms"},
    "create_tag": {"new_id": "catalog_terms"},
    "add_resource_category": {"new_id": "resource_terms"},
    "add_tag_to_resource": {"new_id": "resource_terms"},
    "open_departments": {
        "new_department_id": "departments",
        "new_employee_id": "employees",
    },
    "publish_documents": {"new_resource_id": "resources"},
}

# Integer columns are bigint, except for these flags, levels and small counts.
INT_COLUMNS = {
    *("allow_access", "final_allow_access", "is_manager_granted"),
    *("depth", "levels_up", "hops", "rows_added"),
}
TOP_N_QUERIES = {"search_visible_resources", "top_shared_resources"}
SPARK_TYPES = {
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
    bytes: "binary",
    date: "date",
    datetime: "timestamp_ntz",
}


def run_queries_concurrently(spark, folder, request):
    """Run the selected tests' queries concurrently, since each leaves most cores idle."""

    def run_query(name):
        df = ENTRY_POINTS[name](spark, folder)
        return df, collect_dicts(df)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        names = [test.callspec.params["name"] for test in tests]
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def sample_runs(spark, sample, request):
    return run_queries_concurrently(spark, sample, request)


@pytest.fixture(scope="module")
def crowd_runs(spark, crowd, request):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        return run_queries_concurrently(spark, crowd, request)


def assert_matches_sql(name, folder, df, rows):
    columns, expected = run_sql(folder, SQL[name])
    id_columns = GENERATED_ID_COLUMNS.get(name, {})

    assert [column for column in df.columns if column not in id_columns] == columns
    actual = [tuple(row[column] for column in columns) for row in rows]
    assert to_multiset(actual) == to_multiset(expected)
    if SQL[name].splitlines()[-1].startswith("ORDER BY"):
        assert actual == expected
    dtypes = dict(df.dtypes)
    int_columns = INT_COLUMNS | ({"position"} if name in TOP_N_QUERIES else set())
    for column, values in zip(columns, zip(*expected)):
        for python_type in set(map(type, values)) & SPARK_TYPES.keys():
            assert dtypes[column] == (
                "int" if column in int_columns else SPARK_TYPES[python_type]
            ), column

    for column, table in id_columns.items():
        _, [(max_id,)] = run_sql(
            folder, f"SELECT max({TABLES[table].key}) FROM {table}"
        )
        generated_ids = sorted(
            (row["request_id"], row[column]) for row in rows if row[column] is not None
        )
        assert generated_ids
        assert all(
            a < b
            for a, b in pairwise([max_id, *(new_id for _, new_id in generated_ids)])
        )
        if "error_code" in columns:
            assert all(
                (row[column] is None) != (row["error_code"] is None) for row in rows
            )


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_data(sample, sample_runs, name):
    assert_matches_sql(name, sample, *sample_runs[name].result())


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_cases_with_cluster_config(crowd, crowd_runs, name):
    assert_matches_sql(name, crowd, *crowd_runs[name].result())
