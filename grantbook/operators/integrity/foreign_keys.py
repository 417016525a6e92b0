"""Referential integrity checks for orphaned rows and for child rows that block a delete."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.plans.bloom import narrowed
from grantbook.plans.joins import mark_found, union_all
from grantbook.plans.lineage import counted
from grantbook.schema import FOREIGN_KEYS, TABLES, ForeignKey, get_referencing_keys
from grantbook.sources.catalog import Catalog


def mark_parents(
    rows: DataFrame, table: str, catalog: Catalog
) -> tuple[DataFrame, dict[str, str]]:
    """Flag whether each row's parents exist. Also return a SQL check per foreign key column."""
    checks = {}
    for fk in TABLES[table].foreign_keys:
        flag = f"_has_{fk.column}"
        rows = mark_found(rows, _get_parent_keys(catalog, fk, fk.column), flag)
        checks[fk.column] = f"{fk.column} IS NULL OR {flag}"
    return rows, checks


def find_dangling_keys(catalog: Catalog, tables: Iterable[str] = TABLES) -> DataFrame:
    """Find every foreign key value in ``tables`` that has no matching parent row.

    Returns ``table_name``, ``column_name``, ``row_id`` and ``missing_id``. Foreign keys that
    reference the same parent table share a single anti-join.
    """
    child_tables = set(tables)
    orphans = []
    for parent in dict.fromkeys(
        fk.parent for fk in FOREIGN_KEYS if fk.child in child_tables
    ):
        foreign_keys = [
            fk for fk in get_referencing_keys(parent) if fk.child in child_tables
        ]
        parents = _get_parent_keys(catalog, foreign_keys[0], "parent_id")
        orphans.append(
            get_foreign_key_values(catalog, foreign_keys).join(
                parents, parents.columns, "left_anti"
            )
        )
    return union_all(orphans).selectExpr(
        "child_table AS table_name",
        "child_column AS column_name",
        "row_id",
        "parent_id AS missing_id",
    )


def count_blocking_references(
    catalog: Catalog, table: str, keys: DataFrame
) -> DataFrame:
    """Count references to each of ``keys`` by child table and column. Deletes do not cascade.

    ``keys`` has the ids to delete from ``table`` as ``parent_id``, plus ``kind`` for terms. Child
    rows are pruned and partially aggregated during the scan, so the shuffle size scales with the
    number of keys, and a hot key contributes only one row per task.
    """
    keys, key_count = counted(keys.distinct())
    reference_counts = (
        narrowed(
            get_foreign_key_values(catalog, get_referencing_keys(table)),
            keys,
            key_count,
        )
        .groupBy(*keys.columns, "child_table", "child_column")
        .agg(F.expr("count(*) AS child_rows"))
    )
    return reference_counts.join(keys, keys.columns).selectExpr(
        f"'{table}' AS parent_table",
        "parent_id",
        "child_table",
        "child_column",
        "child_rows",
    )


def get_foreign_key_values(
    catalog: Catalog, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Unpivot ``foreign_keys`` into one row per non-null value.

    The keys must reference the same parent table. Each child table is scanned once.
    """
    frames = []
    for child, child_keys in groupby(foreign_keys, lambda fk: fk.child):
        stack_args = [f"'{fk.column}', {fk.column}" for fk in child_keys]
        frames.append(
            catalog[child].selectExpr(
                f"'{child}' AS child_table",
                f"{TABLES[child].key} AS row_id",
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (child_column, parent_id)",
                *foreign_keys[0].also_equal,
            )
        )
    return union_all(frames).where("parent_id IS NOT NULL")


def _get_parent_keys(catalog: Catalog, fk: ForeignKey, alias: str) -> DataFrame:
    return catalog[fk.parent].selectExpr(
        f"{TABLES[fk.parent].key} AS {alias}", *fk.also_equal
    )
