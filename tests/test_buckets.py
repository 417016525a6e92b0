"""Tests that compaction buckets grants and employees so that reports avoid shuffles."""

import re

import pytest

from grantbook import Catalog
from grantbook.cli import ENTRY_POINTS
from grantbook.jobs import direct, snapshot
from grantbook.operators.reports import access
from tests.support.metrics import plan
from tests.support.tables import SQL, to_multiset, run_sql, tuples


@pytest.fixture(scope="module")
def compacted(spark, crowd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("in buckets"))
    snapshot.compact_snapshot(spark, crowd, folder)
    return folder


@pytest.mark.parametrize(
    "name",
    ["employee_access_view", "employees_with_many_grants", "manager_team_access"],
)
def test_grants_are_counted_and_joined_without_exchange(
    spark, crowd, compacted, as_on_a_cluster, name
):
    exchange_pattern = r"Exchange hashpartitioning\(employee_id"
    report_df = ENTRY_POINTS[name](spark, compacted)
    assert re.search(exchange_pattern, plan(ENTRY_POINTS[name](spark, crowd)))
    assert not re.search(exchange_pattern, plan(report_df))
    assert tuples(report_df) == run_sql(crowd, SQL[name])[1]


def test_temporary_table_definitions_are_dropped(spark, compacted):
    access.access_by_employee(Catalog.open(spark, compacted))
    assert spark.sql("SHOW TABLES LIKE 'grantbook*'").isEmpty()


def test_distinct_deduplicates_across_union_of_bucketed_tables(spark, crowd, compacted):
    def get_distinct_employee_ids(catalog):
        employees_df, grants_df = (
            catalog[n].select("employee_id") for n in ("employees", "resource_access")
        )
        return to_multiset(tuples(employees_df.union(grants_df).distinct()))

    assert get_distinct_employee_ids(
        Catalog.open(spark, compacted)
    ) == get_distinct_employee_ids(Catalog.open(spark, crowd))


def test_bucketed_table_can_be_modified(spark, crowd, compacted, tmp_path):
    outputs = {
        folder: str(tmp_path / str(i)) for i, folder in enumerate((crowd, compacted))
    }
    for folder, output in outputs.items():
        direct.purge_grants(spark, folder, output, crowd)
    unbucketed_df, bucketed_df = (
        access.access_by_employee(Catalog.open(spark, o)) for o in outputs.values()
    )
    assert tuples(unbucketed_df) == tuples(bucketed_df)


def test_skewed_grants_disable_bucketing(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "GRANTS_PER_BUCKET", 1000)
    uniform_df = spark.range(30_000).toDF("employee_id")
    skewed_df = uniform_df.selectExpr(
        "IF(employee_id % 3 = 0, 0, employee_id) AS employee_id"
    )
    assert {
        buckets.count for buckets in snapshot._bucket_layouts(uniform_df).values()
    } == {30}
    assert snapshot._bucket_layouts(skewed_df) == {}
