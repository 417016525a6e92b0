"""Change data capture (CDC) between two snapshots, used to sync downstream replicas."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from grantbook.files import Location
from grantbook.jobs.journal import process_request_journal
from grantbook.plans.bloom import narrowed
from grantbook.plans.concurrency import run_in_parallel
from grantbook.plans.joins import union_all
from grantbook.plans.lineage import counted, new_scratch_path
from grantbook.schema import TABLES, Table
from grantbook.sources.catalog import AUDIT_LOG, Catalog
from grantbook.sources.output import Manifest, OutputFolder


def diff_snapshots(
    spark: SparkSession,
    folder: str,
    newer: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the net inserts, updates and deletes between a snapshot and a ``newer`` one.

    ``newer`` defaults to the result of replaying the journal in ``folder``, including chained
    requests. Each table except the audit log gets a change feed of the same name, with full rows
    for inserts and updates and only ids for deletes. Every row also has ``change`` and
    ``changed_columns``. Returns those two columns for each changed id.
    """
    if newer is None:
        newer = new_scratch_path(spark, "output")
        has_chains = Location(spark, f"{folder}/chained_requests.parquet").exists()
        process_request_journal(
            spark, folder, newer, chained=folder if has_chains else None
        )
    old = Catalog.open(spark, folder).stored
    new = Catalog.open(spark, newer).stored
    names = [name for name in TABLES if name != AUDIT_LOG]
    tasks = (
        partial(table_changes, TABLES[n], *_read_unshared_files(n, old, new))
        for n in names
    )
    feeds = dict(zip(names, run_in_parallel(tasks)))
    manifest = OutputFolder(spark, output).commit(replace=feeds, job="diff_snapshots")
    return union_all(
        manifest.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"{TABLES[name].key} AS row_id",
            "change",
            "changed_columns",
        )
        for name in feeds
    )


def table_changes(table: Table, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``new`` row for each insert or update, and only the id for each delete.

    Large columns (contents and attachments) are compared by SHA-256 digest and joined back for
    changed rows only, which avoids shuffling them for unchanged rows.
    """
    value_cols = table.columns[1:]
    large_cols = [field.name for field in table.fields if field.is_bulky]
    projection = ", ".join(
        f"unhex(sha2({c}, 256)) AS {c}" if c in large_cols else c for c in value_cols
    )
    before, after = (
        df.selectExpr(table.key, f"struct({projection}) AS {alias}")
        for alias, df in (("before", old), ("after", new))
    )
    diff_exprs = ", ".join(
        f"IF(before.{c} <=> after.{c}, NULL, '{c}')" for c in sorted(value_cols)
    )
    change_type = "IF(before IS NULL, 'insert', IF(after IS NULL, 'delete', 'update'))"
    changes = (
        before.join(after, table.key, "full")
        .where("NOT before <=> after")
        .selectExpr(
            table.key,
            "after.*",
            f"{change_type} AS change",
            f"IF({change_type} = 'update', array_compact(array({diff_exprs})), array()) changed_columns",
        )
    )
    if not large_cols:
        return changes
    changed_df, count = counted(changes.drop(*large_cols))
    contents = narrowed(
        new.select(table.key, *large_cols), changed_df.select(table.key), count
    )
    return changed_df.join(contents, table.key, "left").select(changes.columns)


def _read_unshared_files(name: str, *snapshots: Manifest) -> list[DataFrame]:
    """Read a table from each snapshot, skipping shared files since their rows are identical."""
    shared = set.intersection(*(set(s.parts.get(name, ())) for s in snapshots))
    pruned = [
        s.with_parts(name, sorted({*s.parts.get(name, ())} - shared)) for s in snapshots
    ]
    if shared := set.intersection(*(s.files(name) for s in pruned)):
        pruned = [s.with_parts(name, sorted(s.files(name) - shared)) for s in pruned]
    return [s.read(name) for s in pruned]
