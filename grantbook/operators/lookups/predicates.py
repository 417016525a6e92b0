"""Existence and permission checks that add a non-null Boolean column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook import errors
from grantbook.operators.staff import members
from grantbook.plans.joins import lookup, mark_found
from grantbook.schema import TABLES
from grantbook.sources.catalog import Catalog


def mark_existing(
    catalog: Catalog, df: DataFrame, table: str, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether the id in column ``key`` of ``df`` exists in ``table``.

    Most ids in a request are null. To avoid skew, rows with a null key are joined on a hash of
    their first column, and any resulting matches are ignored.
    """
    salted = df.withColumn("_id", F.coalesce(key, F.xxhash64(df.columns[0])))
    flagged = mark_found(
        salted, catalog[table].selectExpr(f"{TABLES[table].key} AS _id"), flag_col
    )
    return flagged.select(
        *df.columns, (F.col(flag_col) & F.col(key).isNotNull()).alias(flag_col)
    )


def validate_department(
    catalog: Catalog, df: DataFrame, key: str = "department_id"
) -> DataFrame:
    """Add a ``department_exists`` flag."""
    return mark_existing(catalog, df, "departments", key, "department_exists")


def validate_employee(
    catalog: Catalog, df: DataFrame, key: str = "employee_id"
) -> DataFrame:
    """Add an ``employee_exists`` flag."""
    return mark_existing(catalog, df, "employees", key, "employee_exists")


def validate_resource(
    catalog: Catalog, df: DataFrame, key: str = "resource_id"
) -> DataFrame:
    """Add a ``resource_exists`` flag."""
    return mark_existing(catalog, df, "resources", key, "resource_exists")


def mark_can_manage(catalog: Catalog, pairs: DataFrame) -> DataFrame:
    """Add ``can_manage``: ``employee_id`` exists and is ``target_id`` or manages their department."""
    managers = members(catalog).selectExpr(
        "employee_id AS target_id", "manager_id AS _manager"
    )
    joined = lookup(validate_employee(catalog, pairs), managers, "target_id")
    is_allowed = "(employee_exists AND employee_id IN (target_id, _manager)) IS TRUE"
    return joined.selectExpr(*pairs.columns, f"{is_allowed} AS can_manage")


def require_employee(catalog: Catalog, employee_id: int | None) -> DataFrame:
    """Return a one-row DataFrame with ``employee_id``, or raise ``RequestRefused`` if not found."""
    ids = catalog["employees"].select("employee_id")
    matches = ids.where(ids.employee_id == employee_id)
    if matches.isEmpty():
        raise errors.RequestRefused(errors.EMPLOYEE_NOT_FOUND)
    return matches.limit(1)
