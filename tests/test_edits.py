"""Tests that updates and deletes rewrite only the affected files."""

from pathlib import Path

import pytest

from grantbook import Catalog
from grantbook.jobs import feed
from grantbook.operators.changes import queries
from grantbook.operators.integrity.rows import delete_from, update_table
from grantbook.schema import TABLES
from tests.support.metrics import total
from tests.support.tables import (
    NOW,
    to_multiset,
    make_request,
    tuples,
    write_table,
    write_tables,
)

GRANTS = [(key, 1, key, 1, None, 0) for key in range(1, 1001)]
STAFF = [(key, "A", "B", None, 1, None, None) for key in range(1, 1001)]


@pytest.fixture
def export(tmp_path):
    """Return a function that writes the given requests and ten files each of employees and grants."""
    folder = tmp_path / "100% of the é+xport"

    def write_export(*requests):
        tables = {"employees": STAFF, "resource_access": GRANTS}
        for name, rows in tables.items():
            for i in range(10):
                file = folder / f"{name}.parquet" / f"{i}.parquet"
                write_table(file, name, rows[100 * i : 100 * i + 100])
        return write_tables(
            folder, tables, resources=[(1, "Plan", 1)], requests=requests
        )

    return write_export


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "the output")


def get_rewritten_files(catalog, table_name):
    """Return the indices of the export files that the snapshot no longer references."""
    active_files = {Path(file).stem for file in catalog.stored.files(table_name)}
    return [i for i in range(10) if str(i) not in active_files]


def test_single_revoke_rewrites_one_file(spark, export, output):
    folder = export(
        make_request(1, "revoke_resource_access", access_id=350, actor_id=1)
    )
    queries.revoke_resource_access(spark, folder, output)
    saved = Catalog.open(spark, output)

    assert to_multiset(tuples(saved["resource_access"])) == to_multiset(
        row for row in GRANTS if row[0] != 350
    )
    assert get_rewritten_files(saved, "resource_access") == [3]
    assert spark.read.parquet(f"{output}/data-*/resource_access").count() == 99

    before = Catalog.open(spark, folder)
    old_df, new_df = feed._read_unshared_files(
        "resource_access", before.stored, saved.stored
    )
    assert (old_df.count(), new_df.count()) == (100, 99)
    changes = tuples(feed.diff_snapshots(spark, folder, output))
    assert changes == [("resource_access", 350, "delete", [])]


@pytest.mark.parametrize("step", [50, 2])
def test_updates_rewrite_only_affected_files(
    spark, export, output, as_on_a_cluster, step
):
    ids = [*range(101, 200, step), *range(801, 900, step), 5000]
    folder = export(
        *(
            make_request(i, "update_access_setting", employee_id=i, flag=None)
            for i in ids
        )
    )
    queries.update_access_setting(spark, folder, output)
    saved = Catalog.open(spark, output)

    expected = [(*row[:4], None, None, NOW) if row[0] in ids else row for row in STAFF]
    assert to_multiset(tuples(saved["employees"])) == to_multiset(expected)
    assert get_rewritten_files(saved, "employees") == [1, 8]


def test_fully_rejected_batch_rewrites_no_files(spark, export, output):
    folder = export(
        make_request(1, "update_access_setting", employee_id=5000, flag=0),
        make_request(2, "update_access_setting", employee_id=5, flag=77),
    )
    queries.update_access_setting(spark, folder, output)
    before, after = (
        Catalog.open(spark, path).stored.parts for path in (folder, output)
    )
    assert after["employees"] == before["employees"]
    assert not list(Path(output).glob("data-*/employees"))


def test_edits_apply_in_order_and_include_uncommitted_rows(spark, export, output):
    table_name = "resource_access"

    def make_keys_df(column, *ids):
        return spark.createDataFrame([(i,) for i in ids], f"{column} bigint")

    update_sql = (
        "SELECT 1L request_id, NULL request_ts, 7L access_id, 9000L employee_id"
    )
    new_df = spark.createDataFrame(
        [(i, 1, 9000, 1, None, 0) for i in (2000, 2001)], TABLES[table_name].ddl
    )
    catalog = Catalog.open(spark, export()).with_rows(
        table_name, new_df.where("access_id = 2000")
    )
    catalog = update_table(catalog, table_name, spark.sql(update_sql))
    catalog = delete_from(catalog, table_name, make_keys_df("employee_id", 9000, None))
    catalog = catalog.with_rows(table_name, new_df.where("access_id = 2001"))
    expected = [(key,) for key in [*range(1, 1001), 2001] if key != 7]
    assert sorted(tuples(catalog[table_name], "access_id")) == expected

    catalog = delete_from(
        catalog.save(output), table_name, make_keys_df("access_id", 2001, 1000)
    ).save(output)
    assert sorted(tuples(catalog[table_name], "access_id")) == expected[:-2]
    assert get_rewritten_files(catalog, table_name) == [0, 9]
    assert (
        delete_from(catalog, table_name, make_keys_df("resource_id", 1))
        .save(output)[table_name]
        .isEmpty()
    )


def test_delete_preserves_partition_column_values(spark, tmp_path, output):
    table_name = "resource_access"
    folder = write_tables(tmp_path / "in", [table_name])
    grants_df = spark.createDataFrame(
        [(i, i % 2, 1, 1, None, 0) for i in range(6)], TABLES[table_name].ddl
    )
    grants_df.write.partitionBy("resource_id").parquet(f"{folder}/{table_name}.parquet")
    delete_keys_df = spark.sql("SELECT 0L AS access_id")
    saved = delete_from(Catalog.open(spark, folder), table_name, delete_keys_df).save(
        output
    )
    assert to_multiset(tuples(saved[table_name], *grants_df.columns)) == to_multiset(
        tuples(grants_df)[1:]
    )


def test_change_feed_does_not_shuffle_unchanged_content(
    spark, monkeypatch, as_on_a_cluster
):
    def make_comments_df(edited_id):
        text_expr = (
            f"repeat(sha2(string(id), 256), 160) || IF(id = {edited_id}, '!', '')"
        )
        ts_exprs = (
            f"timestamp_ntz'2024-01-01' AS {name}"
            for name in ("created_at", "updated_at")
        )
        id_exprs = (
            f"id AS {name}" for name in ("comment_id", "resource_id", "employee_id")
        )
        return spark.range(2000).selectExpr(
            *id_exprs, f"{text_expr} AS comment_text", *ts_exprs
        )

    intermediate_dfs = []
    original_counted = feed.counted
    monkeypatch.setattr(
        feed, "counted", lambda df: intermediate_dfs.append(df) or original_counted(df)
    )
    changes_df = feed.table_changes(
        TABLES["resource_comments"], make_comments_df(-1), make_comments_df(5)
    )
    [(key, text, columns)] = tuples(
        changes_df, "comment_id", "comment_text", "changed_columns"
    )
    assert (key, len(text), columns) == (5, 10_241, ["comment_text"])
    assert (
        0
        < sum(
            total(df, "Exchange", "dataSize") for df in [*intermediate_dfs, changes_df]
        )
        < 1_000_000
    )
