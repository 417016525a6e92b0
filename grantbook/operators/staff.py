"""Employee lookups and joins shared across operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.text import FULL_NAME
from grantbook.sources.catalog import Catalog


def members(catalog: Catalog) -> DataFrame:
    """Inner join employees to departments, adding the ``department`` name and ``manager_id``."""
    departments = catalog["departments"].selectExpr(
        "department_id", "name AS department", "manager_id"
    )
    return catalog["employees"].join(departments, "department_id")


def get_named_members(catalog: Catalog) -> DataFrame:
    """Return ``employee_id``, ``employee_name`` and ``department`` for each department member."""
    return members(catalog).selectExpr(
        "employee_id", f"{FULL_NAME} AS employee_name", "department"
    )


def names(catalog: Catalog, id_col: str, name_col: str) -> DataFrame:
    """Return each employee's id as ``id_col`` and full name as ``name_col``."""
    return catalog["employees"].selectExpr(
        f"employee_id AS {id_col}", f"{FULL_NAME} AS {name_col}"
    )


def postings(
    catalog: Catalog, id_col: str, department_col: str = "department_id"
) -> DataFrame:
    """Return aliased employee ids and non-null department ids. The department need not exist."""
    assigned_employees = catalog["employees"].where("department_id IS NOT NULL")
    return assigned_employees.selectExpr(
        f"employee_id AS {id_col}", f"department_id AS {department_col}"
    )


def get_department_resources(catalog: Catalog) -> DataFrame:
    """Return documents whose owner has a department, adding the owner's ``department_id``."""
    return catalog["resources"].join(postings(catalog, "owner_id"), "owner_id")


def get_owned_resources(catalog: Catalog) -> DataFrame:
    """Return documents whose owner exists, adding ``owner_name``."""
    return catalog["resources"].join(
        names(catalog, "owner_id", "owner_name"), "owner_id"
    )
