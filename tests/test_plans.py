"""Test physical plan properties that matter at scale."""

import re
from types import SimpleNamespace

import pytest

from grantbook import Catalog
from grantbook.cli import ENTRY_POINTS
from grantbook.operators.lookups import documents, search
from grantbook.operators.reports import access
from grantbook.plans.joins import with_counts
from grantbook.plans.lineage import materialize, new_scratch_path
from grantbook.session import prepare
from tests.support.metrics import plan


@pytest.fixture(autouse=True)
def full_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def test_join_to_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = (
        prepare(spark)
        .range(0, 90_000, 1, 8)
        .selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    )
    joined_df = with_counts(df, df, "key", peers="count(*)")
    assert max(row.peers for row in joined_df.collect()) == 30_000
    assert "skew=true" in plan(joined_df)


def test_report_prunes_unused_columns(spark, sample):
    plan_text = plan(access.access_by_employee(Catalog.open(spark, sample)))
    assert "ReadSchema: struct<employee_id:bigint,is_manager_granted:int>" in plan_text


def test_single_lookups_use_predicate_pushdown(spark, sample):
    catalog = Catalog.open(spark, sample)
    assert "EqualTo(department_id,3)" in plan(access.grants_issued(catalog, 3))
    plan_text = plan(search.search(catalog, "guide", owner_id=7, tag_id=104))
    assert "EqualTo(owner_id,7)" in plan_text
    assert "EqualTo(term_id,104)" in plan_text


def test_version_listing_prunes_content_column(spark, sample):
    assert "content" not in plan(
        documents.resource_versions(Catalog.open(spark, sample))
    )


@pytest.mark.parametrize(
    "name",
    [
        "search_resources",
        "search_visible_resources",
        "purge_grants",
        "recommend_resources",
    ],
)
def test_plans_avoid_cross_joins_nested_loops_and_python_udfs(
    spark, crowd, monkeypatch, name
):
    plans, writer_cls = [], type(spark.range(1).write)
    original_parquet = writer_cls.parquet

    def parquet_spy(self, path):
        plans.append(plan(self._df))
        original_parquet(self, path)

    monkeypatch.setattr(writer_cls, "parquet", parquet_spy)
    plans.append(plan(ENTRY_POINTS[name](spark, crowd)))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", "\n".join(plans))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [file, *_] = materialize(spark.range(3)).inputFiles()
    assert spark.sparkContext.getCheckpointDir().removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
