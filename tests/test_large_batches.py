"""Test that large batches shuffle only the rows their requests can match."""

import pytest

from grantbook import Catalog, read_requests
from grantbook.operators.changes import content, intake, organisation
from grantbook.operators.changes.batch import apply_requests
from grantbook.operators.changes.procedure import Insert
from grantbook.operators.changes.timeline import Change, MatchSpec, StoredRows, Timeline
from grantbook.plans import bloom
from tests.support.metrics import rows_shuffled
from tests.support.tables import make_request, tuples, write_tables
from tests.test_batches import assert_matches_serial

LARGE_BATCH_SIZE = 3000


@pytest.fixture
def calls(spark):
    return spark.sql(
        "VALUES (1L, 7L), (9L, 7L), (10L, -1L) AS calls(request_id, employee_id)"
    )


def test_shuffles_only_referenced_employees(catalog_of, calls, as_on_a_cluster):
    catalog = catalog_of(employees=[(key, "A", "B") for key in range(LARGE_BATCH_SIZE)])
    timeline = Timeline(StoredRows(catalog, calls, LARGE_BATCH_SIZE, repeatedly=True))
    result_df = timeline.find(calls, "employees", "employee_id", "known")
    assert sorted(tuples(result_df, "request_id", "known")) == [
        (1, True),
        (9, True),
        (10, False),
    ]
    assert rows_shuffled(result_df) < 20


def test_chained_lookup_shuffles_only_referenced_rows(
    catalog_of, calls, as_on_a_cluster
):
    catalog = catalog_of(
        employees=[(key, "A", "B") for key in range(LARGE_BATCH_SIZE)],
        resources=[(7, "Plan", 70), (8, "Memo", 80)],
    )
    calls = calls.withColumnRenamed("employee_id", "resource_id")
    timeline = Timeline(StoredRows(catalog, calls, LARGE_BATCH_SIZE, repeatedly=True))
    result_df = timeline.find(
        calls, "resources", "resource_id", "is_stored", owner_id="owner_id"
    )
    result_df = timeline.find(result_df, "employees", "owner_id", "known")
    expected = [(1, 70, True), (9, 70, True), (10, None, False)]
    assert sorted(tuples(result_df, "request_id", "owner_id", "known")) == expected
    assert rows_shuffled(result_df) < 20


def test_shuffles_only_referenced_inserted_rows(
    spark, catalog_of, calls, as_on_a_cluster
):
    validated_df = spark.range(LARGE_BATCH_SIZE).selectExpr(
        "id AS request_id",
        "id AS employee_id",
        "NULL AS request_ts",
        "NULL AS error_code",
    )
    change = Change(Insert("resource_access", "employee_id"), validated_df)
    timeline = Timeline(
        StoredRows(catalog_of(), calls, LARGE_BATCH_SIZE, repeatedly=True), [change]
    )
    result_df = timeline.any_row(
        calls, "holds", MatchSpec("resource_access", "employee_id")
    )
    assert sorted(tuples(result_df, "request_id", "holds")) == [
        (1, False),
        (9, True),
        (10, False),
    ]
    assert rows_shuffled(result_df) < 20


def test_bloom_filter_is_sized_by_per_procedure_request_count(
    spark, tmp_path, monkeypatch
):
    filter_sizes = []
    original_narrowed = bloom.narrowed

    def narrowed_spy(df, keys, at_most):
        filter_sizes.append(at_most)
        return original_narrowed(df, keys, at_most)

    monkeypatch.setattr(bloom, "narrowed", narrowed_spy)
    requests = [make_request(i, "add_department", name="Unit") for i in range(1, 100)]
    requests.append(
        make_request(100, "update_comment", comment_id=1, actor_id=1, body="Hm")
    )
    folder = write_tables(tmp_path, requests=requests)
    stages = [organisation.add_department, content.update_comment]
    batch = apply_requests(
        Catalog.open(spark, folder), read_requests(spark, folder), stages
    )
    assert_matches_serial(batch.catalog, folder, stages)
    assert filter_sizes == [1]


def test_reference_resolution_does_not_shuffle_requests_without_references(
    spark, as_on_a_cluster
):
    requests_df = spark.range(1, LARGE_BATCH_SIZE + 1).selectExpr(
        "id AS request_id",
        "'add_employee' AS operation",
        "1L AS department_id",
        "CASE id WHEN 5 THEN 0L WHEN 6 THEN 7L END AS department_id_ref",
    )
    reserved_df = spark.sql(
        "SELECT 0L request_id, 'add_department' operation, 42L reserved_id"
    )
    resolved_df = intake._resolve_references(
        requests_df, reserved_df, [organisation.add_employee]
    )
    expected = [
        (i, 42 if i == 5 else 1, i == 6) for i in range(1, LARGE_BATCH_SIZE + 1)
    ]
    assert (
        sorted(tuples(resolved_df, "request_id", "department_id", "_broken"))
        == expected
    )
    assert rows_shuffled(resolved_df) < 20
