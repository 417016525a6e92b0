"""Check and enforce table constraints on incoming rows before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook import errors
from grantbook.operators.integrity.foreign_keys import mark_parents
from grantbook.operators.integrity.rows import apply_insert_defaults, assign_ids
from grantbook.operators.integrity.rules import (
    Rule,
    classify_first_wins,
    build_column_rules,
)
from grantbook.plans.joins import lookup, mark_found, union_all
from grantbook.plans.lineage import materialize, materialize_with_metrics
from grantbook.schema import TABLES
from grantbook.sources.catalog import Catalog


def find_constraint_violations(
    catalog: Catalog, table: str, rows: DataFrame
) -> DataFrame:
    """Find every constraint that ``rows`` would violate in ``table``, without loading them.

    ``rows`` has a unique ``request_id`` and any of the table's columns. A null key is allowed, as
    the load would generate it. Returns ``request_id``, ``table_name``, ``column_name`` and
    ``violation``.
    """
    schema = TABLES[table]
    rows = apply_insert_defaults(table, rows, now="NULL")
    checks = []
    for field in schema.fields[1:]:
        if field.required:
            checks.append(
                f"'{field.name}', '{errors.NOT_NULL.code}', {field.name} IS NOT NULL"
            )
        if limit_check := field.within_limit(field.name):
            checks.append(
                f"'{field.name}', '{errors.VALUE_TOO_LARGE.code}', {limit_check}"
            )
    check_results = rows.selectExpr(
        "request_id",
        f"stack({len(checks)}, {', '.join(checks)}) AS (column_name, violation, holds)",
    )
    violations = [
        check_results.where("NOT holds"),
        _find_duplicates(rows, catalog[table], schema.key),
    ]
    if table == "catalog_terms":
        is_tag = "kind = 'tag'"
        violations.append(
            _find_duplicates(rows.where(is_tag), catalog[table].where(is_tag), "name")
        )
    return union_all(violations).selectExpr(
        "request_id", f"'{table}' AS table_name", "column_name", "violation"
    )


def _find_duplicates(rows: DataFrame, stored: DataFrame, column: str) -> DataFrame:
    """Find the rows whose ``column`` value duplicates a stored row or another incoming row."""
    incoming = rows.where(f"{column} IS NOT NULL").select("request_id", column)
    existing = stored.select(column).join(
        incoming.select(column).distinct(), column, "left_semi"
    )
    duplicates = (
        union_all([incoming, existing]).groupBy(column).count().where("count > 1")
    )
    return lookup(incoming, duplicates.select(column), column, "left_semi").selectExpr(
        "request_id",
        f"'{column}' AS column_name",
        f"'{errors.DUPLICATE_KEY.code}' AS violation",
    )


def validate_load(
    catalog: Catalog, table: str, rows: DataFrame
) -> tuple[DataFrame, int]:
    """Prepare ``rows`` for ``table`` and validate them as if they were inserted sequentially.

    ``rows`` has a unique ``request_id``, ``request_ts`` and any of the table's columns. Missing ids
    are generated above the highest stored or supplied id to avoid collisions. Returns the prepared
    rows with their verdicts, and the highest id now in use.
    """
    schema = TABLES[table]
    key = schema.key
    rows, id_stats = materialize_with_metrics(
        apply_insert_defaults(table, rows, now="request_ts"),
        highest=f"greatest(max({key}), {catalog.last_ids([table])[table]})",
        missing=f"count_if({key} IS NULL)",
    )
    existing = (
        catalog[table].select(key).join(rows.select(key).distinct(), key, "left_semi")
    )
    enriched = mark_found(
        assign_ids(rows, key, id_stats["highest"], ["request_id"]), existing, "stored"
    )
    enriched, parent_checks = mark_parents(enriched, table, catalog)
    rules = [
        *build_column_rules(table, *schema.columns),
        Rule("NOT (stored OR taken)", errors.DUPLICATE_KEY),
        *(Rule(check, errors.FK_PARENT_MISSING) for check in parent_checks.values()),
    ]
    verdicts = classify_first_wins(enriched, [key], rules)
    verdicts = verdicts.select(
        "request_id", *schema.columns, "error_code", "error_message"
    )
    return materialize(verdicts), id_stats["highest"] + id_stats["missing"]
