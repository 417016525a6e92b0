"""Split a full export into a consistent catalog and rejected rows."""

from __future__ import annotations

from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from grantbook import errors
from grantbook.operators.integrity.foreign_keys import mark_parents
from grantbook.operators.integrity.rules import REJECTED, Rule, classify_requests
from grantbook.plans.concurrency import run_in_parallel
from grantbook.plans.graphs import find_ancestors
from grantbook.plans.lineage import materialize
from grantbook.schema import TABLES
from grantbook.sources.catalog import Catalog


def validate_catalog(catalog: Catalog) -> tuple[Catalog, dict[str, DataFrame]]:
    """Return the catalog of valid rows, and each table's rejected rows with their errors.

    A row is invalid if it exceeds a size limit or references a missing or invalid row, so parent
    tables are validated first. Invalid ids are found using key-only joins and then removed with an
    anti-join, which keeps text and attachments out of the validation shuffles.
    """
    sorter = TopologicalSorter(
        {
            name: {fk.parent for fk in table.foreign_keys} - {name}
            for name, table in TABLES.items()
        }
    )
    sorter.prepare()
    rejected = {}
    while sorter.is_active():
        ready = sorter.get_ready()
        for name, invalid in zip(
            ready,
            run_in_parallel(partial(_find_invalid_rows, catalog, n) for n in ready),
        ):
            df, key = catalog[name], TABLES[name].key
            rejected[name] = df.join(invalid, key)
            catalog = catalog.with_table(
                name, df.join(invalid.select(key), key, "left_anti")
            )
            sorter.done(name)
    return catalog, rejected


def _find_invalid_rows(catalog: Catalog, table: str) -> DataFrame:
    """Return the key, ``error_code`` and ``error_message`` of each invalid row in ``table``."""
    schema = TABLES[table]
    rules = [
        Rule(
            size_check,
            errors.VALUE_TOO_LARGE._replace(message=f"{field.name} exceeds its limit"),
        )
        for field in schema.fields
        if (size_check := field.within_limit(field.name))
    ]
    if table == "departments":
        df, parent_checks = _mark_ancestors(catalog[table], rules)
    else:
        df, parent_checks = mark_parents(catalog[table], table, catalog)
    for column, check in parent_checks.items():
        reason = f"{column} names a missing or rejected row"
        rules.append(Rule(check, errors.FK_PARENT_MISSING._replace(message=reason)))
    invalid = classify_requests(df, rules).where(REJECTED)
    return materialize(invalid.select(schema.key, "error_code", "error_message"))


def _mark_ancestors(
    departments: DataFrame, size_rules: list[Rule]
) -> tuple[DataFrame, dict[str, str]]:
    """Flag whether each department's entire ancestor chain is valid. Cycles are allowed."""
    is_valid = " AND ".join(rule.must_hold for rule in size_rules)
    ancestors = find_ancestors(
        departments.selectExpr(
            "department_id AS id", "parent_id AS parent", f"{is_valid} AS label"
        )
    )
    flags = ancestors.selectExpr(
        "id AS department_id",
        "status != 'orphaned' AND array_min(labels) AS _sound_ancestors",
    )
    return departments.join(flags, "department_id"), {"parent_id": "_sound_ancestors"}
