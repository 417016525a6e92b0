"""Direct loads, updates and deletes that enforce table constraints but bypass business rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.changes.batch import apply_requests
from grantbook.operators.changes.organisation import update_employee
from grantbook.operators.integrity.constraints import validate_load
from grantbook.operators.integrity.rows import delete_from, find_first_matching_request
from grantbook.operators.integrity.rules import ACCEPTED, REJECTED, build_outcomes
from grantbook.plans.joins import with_counts
from grantbook.plans.lineage import materialize
from grantbook.schema import TABLES
from grantbook.sources.catalog import OUTCOMES, Catalog
from grantbook.sources.requests import (
    select_requests,
    employee_rows,
    grant_rows,
    read_requests,
    filter_unprocessed,
)


def import_employees(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Load employees, filling in ids and defaults. Invalid rows go to ``rejected_employees``."""
    journal = read_requests(spark, requests or folder)
    validated_df = _import(
        Catalog.open(spark, folder), journal, "employees", employee_rows, output
    )
    return validated_df.drop("updated_at", "error_message")


def import_grants(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Load migrated grants without permission checks.

    Invalid rows go to ``rejected_resource_access``.
    """
    journal = read_requests(spark, requests or folder)
    validated_df = _import(
        Catalog.open(spark, folder), journal, "resource_access", grant_rows, output
    )
    return validated_df.drop("error_message")


def _import(
    catalog: Catalog,
    journal: DataFrame,
    table: str,
    extract_rows: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    schema = TABLES[table]
    validated_df, last_id = validate_load(
        catalog, table, extract_rows(filter_unprocessed(catalog, journal))
    )
    (
        catalog.with_rows(table, validated_df.where(ACCEPTED).select(schema.columns))
        .with_rows(f"rejected_{table}", validated_df.where(REJECTED))
        .with_rows(
            OUTCOMES, build_outcomes(validated_df, f"import_{table}", schema.key)
        )
        .with_last_ids({table: last_id})
        .save(output, f"import_{table}")
    )
    return validated_df


def transfer_employees(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Apply department transfers and return every employee's resulting department.

    Transfers to a nonexistent department go to ``rejected_transfers``.
    """
    journal = read_requests(spark, requests or folder)
    batch = apply_requests(Catalog.open(spark, folder), journal, update_employee)
    transfers = batch.verdicts[update_employee].drop("department_exists")
    snapshot = batch.catalog.with_rows("rejected_transfers", transfers.where(REJECTED))
    snapshot = snapshot.save(output, "transfer_employees")
    employees = snapshot["employees"].select(
        "employee_id", "department_id", "updated_at"
    )
    return with_counts(
        employees, transfers.where(ACCEPTED), "employee_id", updates_applied="count(*)"
    )


def purge_grants(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Delete grants by id, document, grantee or (document, grantee) pair.

    Returns each deleted grant with the first request that matched it.
    """
    table = "resource_access"
    catalog = Catalog.open(spark, folder)
    journal = read_requests(spark, requests or folder)
    deletes = select_requests(
        journal, "delete_grant", "access_id", "resource_id", "employee_id"
    )
    purged_df = materialize(find_first_matching_request(table, catalog[table], deletes))
    catalog = catalog.with_last_ids(catalog.last_ids([table]))
    delete_from(catalog, table, purged_df.select("access_id")).save(
        output, "purge_grants"
    )
    return purged_df
