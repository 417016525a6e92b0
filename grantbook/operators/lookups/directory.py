"""Lookups for departments, employees and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook import errors
from grantbook.operators.lookups.predicates import require_employee, validate_employee
from grantbook.operators.staff import members
from grantbook.plans.joins import Ids, lookup, filter_by_ids, with_counts
from grantbook.sources.catalog import Catalog


def department_info(catalog: Catalog, department_id: Ids = None) -> DataFrame:
    """Return the selected departments with their managers, or nulls if the manager is missing."""
    departments = filter_by_ids(catalog["departments"], "department_id", department_id)
    managers = catalog["employees"].selectExpr(
        "employee_id AS manager_id", "employee_id", "first_name", "last_name"
    )
    return departments.join(managers, "manager_id", "left").select(
        "department_id", "name", "employee_id", "first_name", "last_name"
    )


def list_employees(catalog: Catalog) -> DataFrame:
    """List employees who belong to a department, with the department name."""
    return members(catalog).select(
        "employee_id", "first_name", "last_name", "department"
    )


def list_categories(catalog: Catalog) -> DataFrame:
    """List all categories with their resource link counts, sorted by name."""
    categories = catalog["catalog_terms"].where("kind = 'category'")
    links = catalog["resource_terms"].where("kind = 'category'")
    return (
        with_counts(categories, links, "term_id", resources_count="count(*)")
        .selectExpr("term_id AS category_id", "name", "description", "resources_count")
        .orderBy("name", "category_id")
    )


def employee_details(catalog: Catalog, employee_id: int) -> DataFrame:
    """Return an employee's profile, or an empty DataFrame if they have no department."""
    return _build_profiles(catalog, require_employee(catalog, employee_id))


def batch_get_employee_details(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """The profile, or a refusal, for each ``(request_id, employee_id)``."""
    profiles = _build_profiles(catalog, requests.select("employee_id").distinct())
    responses = lookup(validate_employee(catalog, requests), profiles, "employee_id")
    return responses.where(
        "NOT employee_exists OR department_id IS NOT NULL"
    ).selectExpr(
        "request_id",
        "employee_id",
        f"IF(employee_exists, NULL, '{errors.EMPLOYEE_NOT_FOUND.code}') AS error_code",
        *profiles.columns[1:],
    )


def _build_profiles(catalog: Catalog, employee_ids: DataFrame) -> DataFrame:
    """Build profiles for the given department members, counting documents owned and grants held."""
    profiles = members(catalog).selectExpr(
        "employee_id",
        "first_name",
        "last_name",
        "allow_access",
        "department_id",
        "department AS department_name",
    )
    owned = catalog["resources"].selectExpr("owner_id AS employee_id", "true AS owns")
    grants = catalog["resource_access"].selectExpr("employee_id", "false AS owns")
    return with_counts(
        profiles.join(employee_ids, "employee_id", "left_semi"),
        owned.unionByName(grants),
        "employee_id",
        resources_count="count_if(owns)",
        shared_access_count="count_if(NOT owns)",
    )
