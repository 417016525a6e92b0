"""Integrity checks over a folder that holds the catalog and its request journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.integrity.constraints import find_constraint_violations
from grantbook.operators.integrity.foreign_keys import (
    find_dangling_keys,
    count_blocking_references,
)
from grantbook.plans.joins import union_all
from grantbook.sources.catalog import Catalog
from grantbook.sources.requests import (
    select_requests,
    employee_rows,
    grant_rows,
    read_requests,
)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the journal's direct row loads and list each row's constraint violations.

    Violations use the journal's column names, since that is where the data must be corrected.
    """
    catalog = Catalog.open(spark, folder)
    requests = read_requests(spark, folder)
    employee_violations = find_constraint_violations(
        catalog, "employees", employee_rows(requests)
    )
    grant_violations = find_constraint_violations(
        catalog, "resource_access", grant_rows(requests)
    )
    journal_names = {"granted_by": "actor_id", "is_manager_granted": "flag"}
    return employee_violations.unionByName(
        grant_violations.replace(journal_names, subset="column_name")
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List every foreign key value, in any table, that has no matching parent row."""
    return find_dangling_keys(Catalog.open(spark, folder))


def find_delete_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the references to each employee, document or category targeted by a delete request."""
    catalog = Catalog.open(spark, folder)
    requests = read_requests(spark, folder)
    delete_keys = {
        "employees": select_requests(
            requests, "remove_employee", "employee_id AS parent_id"
        ),
        "resources": select_requests(
            requests, "remove_resource", "resource_id AS parent_id"
        ),
        "catalog_terms": select_requests(
            requests,
            "delete_category",
            "category_id AS parent_id",
            "'category' AS kind",
        ),
    }
    return union_all(
        count_blocking_references(catalog, table, keys.drop("request_id"))
        for table, keys in delete_keys.items()
    )
