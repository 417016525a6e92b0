"""Graph analysis of access grants between employees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.plans.graphs import connected_components, page_rank
from grantbook.plans.joins import build_agg_columns, lookup
from grantbook.plans.lineage import materialize
from grantbook.sources.catalog import Catalog


def find_sharing_circles(catalog: Catalog) -> DataFrame:
    """Find each employee's circle: their connected component in the graph of mutual grants."""
    mutual_edges = (
        catalog["resource_access"]
        .where("employee_id != granted_by")
        .groupBy(
            F.expr("least(employee_id, granted_by) AS a"),
            F.expr("greatest(employee_id, granted_by) AS b"),
        )
        .agg(F.expr("min(granted_by) != max(granted_by) AS mutual"))
        .where("mutual")
    )
    components = connected_components(
        materialize(_filter_employee_edges(catalog, mutual_edges, "a", "b"))
    )
    memberships = materialize(
        catalog["employees"]
        .join(components.withColumnRenamed("id", "employee_id"), "employee_id", "left")
        .selectExpr(
            "employee_id",
            "department_id",
            "coalesce(component, employee_id) AS component",
        )
    )
    summary = memberships.groupBy("component").agg(
        *build_agg_columns(
            circle_id="min(employee_id)",
            circle_size="count(*)",
            circle_departments="count(DISTINCT department_id)",
        )
    )
    return lookup(memberships, summary, "component", "inner").drop(
        "component", "department_id"
    )


def compute_influence(
    catalog: Catalog, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over edges from grantee to grantor.

    An edge's weight is the number of distinct documents granted.
    """
    edges = (
        catalog["resource_access"]
        .where("employee_id != granted_by")
        .groupBy(F.expr("employee_id AS source"), F.expr("granted_by AS target"))
        .agg(F.expr("count(DISTINCT resource_id) AS weight"))
    )
    edges = materialize(_filter_employee_edges(catalog, edges, "source", "target"))
    nodes = catalog["employees"].selectExpr("employee_id AS id")
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "id", "employee_id"
    )


def _filter_employee_edges(
    catalog: Catalog, edges: DataFrame, *endpoint_cols: str
) -> DataFrame:
    for endpoint_col in endpoint_cols:
        employee_ids = catalog["employees"].selectExpr(f"employee_id AS {endpoint_col}")
        edges = edges.join(employee_ids, endpoint_col, "left_semi")
    return edges
