"""Standard access reports.

Grants are not deduplicated, so a duplicate document-employee pair counts twice. Reports that take
a ``department_id`` cover every department when it is None.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.text import FULL_NAME
from grantbook.operators.staff import get_department_resources, members, postings
from grantbook.plans.joins import (
    Ids,
    build_agg_columns,
    lookup,
    filter_by_ids,
    with_counts_by_unique_key,
)
from grantbook.plans.ordering import SLICE_COLUMN, assign_slices, top_n_per_group
from grantbook.sources.catalog import Catalog

_GRANT_COUNTS = {
    "access_count": "count(*)",
    "manager_granted_count": "count_if(is_manager_granted = 1)",
}


def access_by_employee(catalog: Catalog) -> DataFrame:
    """Count the total and manager-issued grants held by each department member."""
    employee_counts = with_counts_by_unique_key(
        catalog["employees"], catalog["resource_access"], "employee_id", **_GRANT_COUNTS
    )
    report = employee_counts.join(catalog["departments"], "department_id").selectExpr(
        "employee_id",
        f"{FULL_NAME} AS employee_name",
        "name AS department",
        *_GRANT_COUNTS,
    )
    return report.orderBy(F.desc("access_count"), "employee_id")


def access_by_resource(catalog: Catalog) -> DataFrame:
    """Count the grants on each document whose owner belongs to a department."""
    owners = members(catalog).selectExpr(
        "employee_id AS owner_id",
        f"{FULL_NAME} AS owner_name",
        "department AS owner_department",
    )
    documents = (
        catalog["resources"]
        .join(owners, "owner_id")
        .selectExpr(
            "resource_id", "title AS resource_title", "owner_name", "owner_department"
        )
    )
    report = with_counts_by_unique_key(
        documents, catalog["resource_access"], "resource_id", **_GRANT_COUNTS
    )
    return report.orderBy(F.desc("access_count"), "resource_id")


def grants_issued(catalog: Catalog, department_id: Ids = None) -> DataFrame:
    """Count the grants issued by each employee of a department."""
    issued_grants = catalog["resource_access"].selectExpr("granted_by AS employee_id")
    employee_counts = with_counts_by_unique_key(
        _get_employee_names(catalog, department_id),
        issued_grants,
        "employee_id",
        granted_access_count="count(*)",
    )
    return _list_by_department(employee_counts, "granted_access_count")


def grants_across_departments(catalog: Catalog, department_id: Ids = None) -> DataFrame:
    """Count cross-department grants by source department and target department name."""
    grantors = filter_by_ids(
        postings(catalog, "granted_by"), "department_id", department_id
    )
    target_departments = catalog["departments"].selectExpr(
        "department_id AS target_id", "name AS target_department"
    )
    cross_department_counts = (
        catalog["resource_access"]
        .join(postings(catalog, "employee_id", "target_id"), "employee_id")
        .groupBy("granted_by", "target_id")
        .count()
        .join(grantors, "granted_by")
        .where("department_id != target_id")
    )
    return (
        cross_department_counts.join(target_departments, "target_id")
        .groupBy("department_id", "target_department")
        .agg(F.expr("sum(count) AS access_count"))
        .orderBy("department_id", F.desc("access_count"), "target_department")
    )


def heavy_holders(
    catalog: Catalog, department_id: Ids = None, more_than: int = 3
) -> DataFrame:
    """Return the employees of a department who hold more than ``more_than`` grants."""
    grant_counts = (
        catalog["resource_access"]
        .groupBy("employee_id")
        .agg(F.expr("count(*) AS access_count"))
    )
    above_threshold = grant_counts.where(f"access_count > {int(more_than)}")
    employees = _get_employee_names(catalog, department_id)
    return _list_by_department(
        employees.join(above_threshold, "employee_id"), "access_count"
    )


def opt_outs(catalog: Catalog) -> DataFrame:
    """Count and list the employees who opted out of grants, grouped by department name.

    For large departments, names are sorted within range slices, which are then concatenated.
    """
    opted_out = members(catalog).where("allow_access = 0")
    opted_out = opted_out.selectExpr(
        "department", "last_name", "employee_id", f"{FULL_NAME} AS name"
    )
    slices, _ = assign_slices(opted_out, ["department"], ["last_name", "employee_id"])
    per_slice = slices.groupBy("department", SLICE_COLUMN).agg(
        *build_agg_columns(
            people="count(*)",
            names="listagg(name, ', ') WITHIN GROUP (ORDER BY last_name, employee_id)",
        )
    )
    per_department = per_slice.groupBy("department").agg(
        *build_agg_columns(
            restricted_employees_count="sum(people)",
            employees_list=f"listagg(names, ', ') WITHIN GROUP (ORDER BY {SLICE_COLUMN})",
        )
    )
    return per_department.orderBy(F.desc("restricted_employees_count"), "department")


def team_access(catalog: Catalog) -> DataFrame:
    """Count grants per member of each manager's team. Groups by name, so identical names merge."""
    managers = catalog["employees"].selectExpr(
        "employee_id AS manager_id",
        "first_name AS manager_first",
        "last_name AS manager_last",
    )
    teams = catalog["departments"].join(managers, "manager_id")
    employee_counts = with_counts_by_unique_key(
        catalog["employees"], catalog["resource_access"], "employee_id", held="count(*)"
    )
    return (
        employee_counts.join(teams, "department_id")
        .groupBy("name", "manager_first", "manager_last", "first_name", "last_name")
        .agg(F.expr("sum(held) AS access_count"))
        .selectExpr(
            "name AS department",
            "concat(manager_first, ' ', manager_last) AS manager_name",
            f"{FULL_NAME} AS employee_name",
            "access_count",
        )
        .orderBy("department", F.desc("access_count"), "manager_name", "employee_name")
    )


def get_most_shared_resources(catalog: Catalog, top_n: int = 3) -> DataFrame:
    """Return each department's top documents by distinct grantees, with cross-department counts."""
    distinct_grants = (
        catalog["resource_access"].select("resource_id", "employee_id").distinct()
    )
    grantees_by_department = (
        distinct_grants.join(
            postings(catalog, "employee_id", "reader_department"), "employee_id", "left"
        )
        .groupBy("resource_id", "reader_department")
        .count()
    )
    documents = get_department_resources(catalog).select("resource_id", "department_id")
    grantee_counts = (
        lookup(grantees_by_department, documents, "resource_id", "inner")
        .groupBy("department_id", "resource_id")
        .agg(
            *build_agg_columns(
                grantees="sum(count)",
                outside_grantees="sum(IF(reader_department != department_id, count, 0))",
            )
        )
    )
    top_documents = top_n_per_group(
        grantee_counts, ["department_id"], ["-grantees", "resource_id"], top_n
    )
    return top_documents.join(catalog["resources"], "resource_id").select(
        "department_id",
        "position",
        "resource_id",
        "title",
        "grantees",
        "outside_grantees",
    )


def _get_employee_names(catalog: Catalog, department_id: Ids) -> DataFrame:
    assigned_employees = catalog["employees"].where("department_id IS NOT NULL")
    employees = filter_by_ids(assigned_employees, "department_id", department_id)
    return employees.selectExpr(
        "department_id", "employee_id", f"{FULL_NAME} AS employee_name"
    )


def _list_by_department(df: DataFrame, count_col: str) -> DataFrame:
    report = df.select("department_id", "employee_id", "employee_name", count_col)
    return report.orderBy("department_id", F.desc(count_col), "employee_id")
