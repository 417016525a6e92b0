"""Catalog maintenance jobs: employee offboarding and deduplication after bulk loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.operators.integrity.rows import delete_from, update_table
from grantbook.operators.networks.hierarchy import find_nearest_managers
from grantbook.plans.joins import build_agg_columns, lookup, union_all
from grantbook.plans.lineage import materialize
from grantbook.schema import TABLES
from grantbook.sources.catalog import Catalog
from grantbook.sources.edits import Edit
from grantbook.sources.requests import select_requests, read_requests

OFFBOARDING_ACTIONS = "offboarding_actions"

_HANDOVER_ACTION = "IF(successor_id IS NULL, 'stranded', 'handed_over')"

# Table name -> (column referencing the departing employee, SQL expression for the action).
_OFFBOARDING_RULES = {
    "resources": ("owner_id", _HANDOVER_ACTION),
    "departments": ("manager_id", _HANDOVER_ACTION),
    "resource_access": ("employee_id", "'revoked'"),
    "employees": ("employee_id", "'closed'"),
}

# Unique keys enforced by the change procedures, in addition to tag names.
_LINK_UNIQUE_KEYS = {
    "resource_terms": ["resource_id", "kind", "term_id"],
    "resource_access": ["resource_id", "employee_id"],
    "access_restrictions": ["employee_id", "restricted_employee_id"],
}


def offboard_employees(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Deactivate employees with a removal request and reassign their documents and departments.

    Historical references prevent most departing employees from being deleted. Instead, their grants
    are revoked, new grants are blocked, and their documents and departments are reassigned to the
    nearest remaining manager above them. Updated rows take the timestamp of the employee's latest
    removal request. Returns one action per affected row and appends those actions to the
    ``offboarding_actions`` table.
    """
    catalog = Catalog.open(spark, folder)
    removals = select_requests(
        read_requests(spark, requests or folder),
        "remove_employee",
        "request_ts",
        "employee_id",
    )
    latest_aggs = build_agg_columns(
        request_id="max(request_id)", request_ts="max(request_ts)"
    )
    employees = catalog["employees"].select("employee_id", "department_id")
    leavers = materialize(
        removals.groupBy("employee_id").agg(*latest_aggs).join(employees, "employee_id")
    )
    remaining_ids = employees.join(leavers, "employee_id", "left_anti").select(
        "employee_id"
    )
    successors = find_nearest_managers(catalog, remaining_ids).withColumnRenamed(
        "manager_id", "successor_id"
    )
    leavers = materialize(leavers.join(successors, "department_id", "left"))

    actions = union_all(
        catalog[table]
        .selectExpr(f"{TABLES[table].key} AS row_id", f"{column} AS employee_id")
        .join(leavers, "employee_id")
        .selectExpr(f"'{table}' AS table_name", f"{action} AS action", "*")
        for table, (column, action) in _OFFBOARDING_RULES.items()
    )
    actions = materialize(actions)
    report = actions.selectExpr(
        "table_name",
        "row_id",
        "employee_id AS leaver_id",
        "action",
        "IF(action = 'handed_over', successor_id, NULL) AS successor_id",
    )
    updated_catalog = _apply_actions(catalog, actions).with_rows(
        OFFBOARDING_ACTIONS, report
    )
    updated_catalog.save(output, "offboard_employees")
    return report


def _apply_actions(catalog: Catalog, actions: DataFrame) -> Catalog:
    def select_changes(table: str, *exprs: str) -> DataFrame:
        table_actions = actions.where(
            f"table_name = '{table}' AND action != 'stranded'"
        )
        return table_actions.selectExpr(f"row_id AS {TABLES[table].key}", *exprs)

    for table, update_expr in (
        ("resources", "successor_id AS owner_id"),
        ("departments", "successor_id AS manager_id"),
        ("employees", "0 AS allow_access"),
    ):
        changes = select_changes(table, "request_id", "request_ts", update_expr)
        catalog = update_table(catalog, table, changes)
    grants_table = "resource_access"
    catalog = catalog.with_last_ids(catalog.last_ids([grants_table]))
    return delete_from(catalog, grants_table, select_changes(grants_table))


def merge_duplicate_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate tags case-insensitively, then deduplicate links, grants and restrictions.

    Keeps the row with the lowest id in each group and remaps links to the surviving tag. Dropped
    rows are appended to ``merged_<table>`` with their original values and ``kept_id``. Returns the
    ``dropped_id`` and ``kept_id`` of each duplicate.
    """
    source = Catalog.open(spark, folder)
    tag_mapping = _find_duplicates(
        source["catalog_terms"].where("kind = 'tag'"), ["lower(name)"]
    )

    def remap_tag_ids(links: DataFrame) -> DataFrame:
        term_id = F.expr("IF(kind = 'tag', coalesce(kept_id, term_id), term_id)")
        return (
            links.join(tag_mapping, "term_id", "left")
            .withColumn("term_id", term_id)
            .select(links.columns)
        )

    merged = source.with_edit(
        "resource_terms", Edit(tag_mapping.select("term_id"), remap_tag_ids)
    )
    duplicates = {"catalog_terms": tag_mapping}
    duplicates |= {
        table: _find_duplicates(merged[table], keys)
        for table, keys in _LINK_UNIQUE_KEYS.items()
    }

    for table, ids in duplicates.items():
        key = TABLES[table].key
        merged = delete_from(merged, table, ids.select(key))
        merged = merged.with_rows(f"merged_{table}", source[table].join(ids, key))
    merged.with_last_ids(source.last_ids(duplicates)).save(
        output, "merge_duplicate_records"
    )
    return union_all(
        ids.selectExpr(
            f"'{table}' AS table_name", f"{TABLES[table].key} AS dropped_id", "kept_id"
        )
        for table, ids in duplicates.items()
    )


def _find_duplicates(rows: DataFrame, dedup_keys: list[str]) -> DataFrame:
    """Map each duplicate's id to ``kept_id``, the lowest id with the same ``dedup_keys``.

    The id must be the first column of ``rows``.
    """
    id_col = rows.columns[0]
    keyed_df = rows.selectExpr(
        id_col, *(f"{key} AS same_{i}" for i, key in enumerate(dedup_keys))
    )
    group_cols = keyed_df.columns[1:]
    group_stats = keyed_df.groupBy(*group_cols).agg(
        *build_agg_columns(kept_id=f"min({id_col})", copies="count(*)")
    )
    duplicates = lookup(keyed_df, group_stats.where("copies > 1"), group_cols, "inner")
    return materialize(
        duplicates.where(f"{id_col} != kept_id").select(id_col, "kept_id")
    )
