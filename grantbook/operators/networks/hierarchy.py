"""Department hierarchy traversal to any depth, handling cycles and missing parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.operators.lookups.predicates import validate_employee
from grantbook.operators.staff import get_department_resources, postings
from grantbook.plans.graphs import find_ancestors
from grantbook.plans.joins import build_agg_columns, mark_found, union_all
from grantbook.plans.lineage import materialize
from grantbook.sources.catalog import Catalog


def build_department_paths(catalog: Catalog) -> DataFrame:
    """Return each department's ``status`` and, unless cyclic, its root, depth and name path."""
    is_acyclic = "status != 'cyclic'"
    return _get_department_ancestors(catalog["departments"], "name").selectExpr(
        "department_id",
        "status",
        f"IF({is_acyclic}, element_at(ancestors, -1), NULL) AS root_id",
        f"IF({is_acyclic}, size(ancestors) - 1, NULL) AS depth",
        f"IF({is_acyclic}, array_join(reverse(labels), ' / '), NULL) AS path",
    )


def compute_subtree_totals(catalog: Catalog) -> DataFrame:
    """Roll up employee, document and grant counts over each department and its descendants.

    Counts are pre-aggregated per department, or per pair of departments, and only those aggregates
    are propagated to ancestors.
    """
    ancestors = _get_department_ancestors(catalog["departments"]).select(
        "department_id", "ancestors"
    )
    resources_by_owner = catalog["resources"].groupBy(F.expr("owner_id AS employee_id"))
    grants_by_employee = catalog["resource_access"].groupBy("employee_id")
    per_department = (
        catalog["employees"]
        .join(
            resources_by_owner.agg(F.expr("count(*) AS owned")), "employee_id", "left"
        )
        .join(grants_by_employee.agg(F.expr("count(*) AS held")), "employee_id", "left")
        .groupBy("department_id")
        .agg(
            *build_agg_columns(
                headcount="count(*)",
                opted_out="count_if(allow_access = 0)",
                resources_owned="sum(owned)",
                grants_held="sum(held)",
            )
        )
    )
    measures = per_department.columns[1:]
    contributions = ancestors.join(per_department, "department_id", "left").selectExpr(
        "explode(ancestors) AS department_id", "1L AS department_count", *measures
    )
    sum_columns = ["department_count", *measures, "grants_leaving"]
    return (
        union_all([contributions, _count_outbound_grants(catalog, ancestors)])
        .groupBy("department_id")
        .agg(
            *build_agg_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in sum_columns}
            )
        )
    )


def _count_outbound_grants(catalog: Catalog, ancestors: DataFrame) -> DataFrame:
    """Count a grant as outbound for each subtree containing the owner but not the grantee."""
    grant_counts = (
        catalog["resource_access"]
        .join(
            get_department_resources(catalog).select("resource_id", "department_id"),
            "resource_id",
        )
        .join(postings(catalog, "employee_id", "target_id"), "employee_id", "left")
        .where("NOT department_id <=> target_id")
        .groupBy("department_id", "target_id")
        .agg(F.expr("count(*) AS grants_leaving"))
    )
    owner_only_ancestors = (
        "array_except(ancestors, coalesce(target_ancestors, array()))"
    )
    return (
        grant_counts.join(ancestors, "department_id")
        .join(ancestors.toDF("target_id", "target_ancestors"), "target_id", "left")
        .selectExpr(
            f"explode({owner_only_ancestors}) AS department_id", "grants_leaving"
        )
    )


def find_escalation_routes(catalog: Catalog) -> DataFrame:
    """Find each employee's nearest existing manager up the hierarchy, excluding themselves.

    Two candidates per department are enough: the nearest manager, and the next distinct manager as
    a fallback for that person.
    """
    departments = validate_employee(catalog, catalog["departments"], "manager_id")
    ancestors = _get_department_ancestors(
        materialize(departments), "IF(employee_exists, manager_id, NULL)"
    )
    manager_struct = "struct(manager AS manager_id, ancestors[i] AS managing_department_id, i AS levels_up)"
    manager_chain = f"filter(transform(labels, (manager, i) -> {manager_struct}), s -> s.manager_id IS NOT NULL)"
    routes = ancestors.selectExpr(
        "department_id", f"{manager_chain} AS stops"
    ).selectExpr(
        "department_id",
        "get(stops, 0) AS nearest",
        "get(filter(stops, s -> s.manager_id != stops[0].manager_id), 0) AS fallback",
    )
    return (
        catalog["employees"]
        .join(routes, "department_id", "left")
        .withColumn(
            "route", F.expr("IF(nearest.manager_id = employee_id, fallback, nearest)")
        )
        .select("employee_id", "route.*")
    )


def find_nearest_managers(catalog: Catalog, eligible_ids: DataFrame) -> DataFrame:
    """Find each department's nearest manager in ``eligible_ids``, searching up from its own."""
    departments = mark_found(
        catalog["departments"], eligible_ids.toDF("manager_id"), "is_eligible"
    )
    ancestors = _get_department_ancestors(
        materialize(departments), "IF(is_eligible, manager_id, NULL)"
    )
    return ancestors.selectExpr(
        "department_id", "get(array_compact(labels), 0) AS manager_id"
    )


def _get_department_ancestors(
    departments: DataFrame, label_expr: str = "true"
) -> DataFrame:
    nodes = departments.selectExpr(
        "department_id AS id", "parent_id AS parent", f"{label_expr} AS label"
    )
    return find_ancestors(nodes).withColumnRenamed("id", "department_id")
