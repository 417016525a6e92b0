"""Reviews of current access rights, rule violations and grant usage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.times import timestamp, full_days_between
from grantbook.operators.lookups.predicates import mark_existing
from grantbook.plans.graphs import shortest_distances
from grantbook.plans.joins import build_agg_columns, lookup, mark_found, union_all
from grantbook.sources.catalog import Catalog

_PAIR_KEY = ["resource_id", "employee_id"]

# Document activity sources: activity -> (table, id, actor, event time, last edit time).
_ACTIVITY_SOURCES = {
    "comment": (
        "resource_comments",
        "comment_id",
        "employee_id",
        "created_at",
        "updated_at",
    ),
    "file": ("resource_files", "file_id", "uploaded_by", "uploaded_at", "NULL"),
    "version": ("resource_versions", "version_id", "created_by", "created_at", "NULL"),
}


def get_access_rights(catalog: Catalog) -> DataFrame:
    """Return one row per existing document and employee who owns it or holds a grant on it."""
    rights = union_all(
        [
            catalog["resource_access"].selectExpr("*", "false AS owns"),
            _get_owners(catalog).toDF(*_PAIR_KEY).selectExpr("*", "true AS owns"),
        ]
    )
    per_pair = rights.groupBy(*_PAIR_KEY).agg(
        *build_agg_columns(
            is_owner="bool_or(owns)",
            grant_count="count_if(NOT owns)",
            first_granted_at="min(granted_at)",
            manager_granted="bool_or(is_manager_granted <=> 1)",
        )
    )
    existing = per_pair.join(catalog["employees"], "employee_id", "left_semi")
    return existing.join(catalog["resources"], "resource_id", "left_semi").select(
        per_pair.columns
    )


def find_grant_violations(catalog: Catalog) -> DataFrame:
    """Return stored grants that violate the current rules or have an incorrect manager flag."""
    grants = catalog["resource_access"]
    duplicate_pairs = (
        grants.groupBy(*_PAIR_KEY)
        .agg(*build_agg_columns(first_id="min(access_id)", copies="count(*)"))
        .where("copies > 1")
    )
    grantees = (
        catalog["employees"]
        .join(catalog["departments"], "department_id", "left")
        .selectExpr(
            "employee_id", "allow_access", "manager_id", "true AS grantee_exists"
        )
    )
    restrictions = catalog["access_restrictions"].selectExpr(
        "employee_id", "restricted_employee_id AS granted_by"
    )
    enriched_grants = (
        lookup(grants, duplicate_pairs, _PAIR_KEY)
        .join(_get_owners(catalog), "resource_id", "left")
        .join(grantees, "employee_id", "left")
    )
    enriched_grants = mark_existing(
        catalog, enriched_grants, "employees", "granted_by", "grantor_exists"
    )
    enriched_grants = mark_found(
        enriched_grants, restrictions.distinct(), "restricts_grantor"
    )
    granted_by_manager = "granted_by <=> manager_id"
    checks = {
        "dangling": "owner_id IS NULL OR grantee_exists IS NULL OR NOT grantor_exists",
        "unauthorised": f"NOT (granted_by <=> owner_id OR {granted_by_manager})",
        "opted_out": "allow_access <=> 0",
        "restricted": f"restricts_grantor AND NOT {granted_by_manager}",
        "duplicate": "(access_id > first_id) IS TRUE",
        "wrong_flag": f"NOT is_manager_granted <=> IF({granted_by_manager}, 1, 0)",
    }
    violation_flags = enriched_grants.selectExpr(
        "access_id", *(f"{condition} AS {name}" for name, condition in checks.items())
    )
    return violation_flags.where(" OR ".join(checks))


def find_idle_grants(
    catalog: Catalog, as_of: datetime, idle_days: int = 365
) -> DataFrame:
    """Return grants unused for more than ``idle_days``, with the grantee's manager as reviewer.

    Idle time is measured from the grant time or the grantee's last activity on the document,
    whichever is later. Grants with neither timestamp are also included.
    """
    last_activity = (
        _get_activities(catalog)
        .groupBy(*_PAIR_KEY)
        .agg(F.expr("max(greatest(happened_at, edited_at)) AS last_activity_at"))
    )
    as_of_expr = timestamp(as_of)
    cutoff = f"{as_of_expr} - INTERVAL {int(idle_days)} DAYS"
    old_grants = catalog["resource_access"].where(
        f"granted_at IS NULL OR granted_at < {cutoff}"
    )
    idle_grants = lookup(old_grants, last_activity, _PAIR_KEY).where(
        f"(last_activity_at < {cutoff}) IS NOT FALSE"
    )

    employees = catalog["employees"]
    managed_departments = catalog["departments"].join(
        employees.selectExpr("employee_id AS manager_id"), "manager_id", "left_semi"
    )
    managers = employees.join(managed_departments, "department_id").select(
        "employee_id", "manager_id"
    )
    return idle_grants.join(managers, "employee_id", "left").selectExpr(
        "access_id",
        *_PAIR_KEY,
        "manager_id AS reviewer_id",
        "last_activity_at",
        f"{full_days_between('greatest(granted_at, last_activity_at)', as_of_expr)} AS idle_days",
    )


def find_unauthorised_activity(catalog: Catalog) -> DataFrame:
    """Return comments, files and versions created by non-owners who held no grant at the time.

    If a grant exists, activity is not flagged when its timestamp or any grant's timestamp is null.
    """
    first_grants = (
        catalog["resource_access"]
        .groupBy(*_PAIR_KEY)
        .agg(
            *build_agg_columns(
                first_at="min(granted_at)", all_dated="bool_and(granted_at IS NOT NULL)"
            )
        )
    )
    activities = _get_activities(catalog).join(_get_owners(catalog), "resource_id")
    finding = """CASE WHEN all_dated IS NULL THEN 'no_grant'
                      WHEN all_dated AND first_at > happened_at THEN 'before_grant' END"""
    return (
        lookup(activities.where("employee_id != owner_id"), first_grants, _PAIR_KEY)
        .selectExpr(
            "activity",
            "activity_id",
            *_PAIR_KEY,
            "happened_at",
            f"{finding} AS finding",
        )
        .where("finding IS NOT NULL")
    )


def trace_grant_provenance(catalog: Catalog) -> DataFrame:
    """Return each grant's shortest path length from the document owner, or null if unreachable.

    Most grants go directly from the owner to a grantee who never re-shares the document, so the
    path search only includes grants to employees who are also grantors of that document.
    """
    grants = catalog["resource_access"].join(
        _get_owners(catalog), "resource_id", "left"
    )
    edges = grants.where("owner_id IS NOT NULL").selectExpr(
        "resource_id AS graph",
        "nullif(granted_by, owner_id) AS source",
        "employee_id AS target",
    )
    intermediate_nodes = (
        edges.where("source IS NOT NULL")
        .selectExpr("graph", "source AS target")
        .distinct()
    )
    distances = shortest_distances(
        lookup(edges, intermediate_nodes, ["graph", "target"], "left_semi")
    )
    grantor_distances = distances.selectExpr(
        "graph AS resource_id", "node AS granted_by", "distance"
    )
    return lookup(grants, grantor_distances, ["resource_id", "granted_by"]).selectExpr(
        "access_id",
        *_PAIR_KEY,
        "CAST(IF(granted_by = owner_id, 1, distance + 1) AS int) AS hops",
    )


def _get_owners(catalog: Catalog) -> DataFrame:
    return catalog["resources"].select("resource_id", "owner_id")


def _get_activities(catalog: Catalog) -> DataFrame:
    return union_all(
        catalog[table].selectExpr(
            f"'{activity}' AS activity",
            f"{id_col} AS activity_id",
            "resource_id",
            f"{actor_col} AS employee_id",
            f"{time_col} AS happened_at",
            f"CAST({edited_at_expr} AS timestamp_ntz) AS edited_at",
        )
        for activity, (
            table,
            id_col,
            actor_col,
            time_col,
            edited_at_expr,
        ) in _ACTIVITY_SOURCES.items()
    )
