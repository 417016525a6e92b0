"""Tests that Bloom filters have no false negatives and keep shuffles proportional to batch size."""

import pytest

from grantbook import Catalog
from grantbook.operators.changes.timeline import MatchSpec, StoredRows, Timeline
from grantbook.operators.integrity.foreign_keys import count_blocking_references
from grantbook.plans import bloom
from tests.support.metrics import rows_shuffled
from tests.support.tables import tuples


@pytest.mark.parametrize(
    ("max_blocks", "most_strays"), [(bloom.MAX_BLOCKS, 30), (3, 200_000)]
)
def test_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_blocks, most_strays
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    df = spark.range(200_000).selectExpr("id", "nullif(string(id % 7), '3') AS kind")
    keys_df = df.where("id % 40 = 0").selectExpr("kind", "int(id) AS id")
    retained_ids = {
        key for (key,) in tuples(bloom.apply_bloom_filter(df, keys_df, 5000), "id")
    }
    assert (
        set(range(0, 200_000, 40)) <= retained_ids
        and len(retained_ids) <= 5000 + most_strays
    )
    assert bloom.apply_bloom_filter(df, keys_df.limit(0), 0).isEmpty()


@pytest.fixture
def many_grants(spark):
    """Return a catalog of 600,000 skewed grants: employee 0 has a third, others at most one."""
    grants_df = spark.range(0, 600_000, 1, 4).selectExpr(
        "id AS access_id",
        "id AS resource_id",
        "IF(id % 3 = 0, 0, id) AS employee_id",
        "-1 - id AS granted_by",
        "NULL AS granted_at",
        "0 AS is_manager_granted",
    )
    return Catalog.of(spark, resource_access=grants_df)


def test_blocking_reference_count_avoids_full_table_shuffle(
    spark, many_grants, as_on_a_cluster
):
    counts_df = count_blocking_references(
        many_grants, "employees", spark.range(300).toDF("parent_id")
    )
    expected = [(0, 200_000), *((key, 1) for key in range(300) if key % 3)]
    assert sorted(tuples(counts_df, "parent_id", "child_rows")) == expected
    assert 0 < rows_shuffled(counts_df) < 3000


def test_delete_validation_avoids_full_table_shuffle(
    spark, many_grants, as_on_a_cluster
):
    requests_df = spark.range(300).selectExpr("id AS request_id", "id AS employee_id")
    timeline = Timeline(StoredRows(many_grants, requests_df, 300))
    flagged_df = timeline.any_row(
        requests_df, "left_traces", MatchSpec("resource_access", "employee_id")
    )
    assert flagged_df.where("left_traces").count() == 201
    assert 0 < rows_shuffled(flagged_df) < 3000
