"""Reconstruction of grant history from the audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.audit import (
    DATED_ACCESS_ENTRY,
    GRANT_DETAILS,
    LOGGED_RESOURCE_ID,
)
from grantbook.functions.text import format_template
from grantbook.functions.times import timestamp
from grantbook.plans.joins import build_agg_columns, lookup
from grantbook.plans.lineage import materialize
from grantbook.sources.catalog import Catalog


def find_audit_discrepancies(catalog: Catalog, logged_since: datetime) -> DataFrame:
    """Reconcile stored grants with the audit log and return the first discrepancy per grant.

    Grants issued before ``logged_since`` are not expected to have a log entry.
    """
    entries = catalog["audit_logs"].where(
        "entity_type = 'access' AND action_type IN ('grant', 'revoke') AND entity_id IS NOT NULL"
    )
    logged_grants = entries.groupBy(F.expr("entity_id AS access_id")).agg(
        *build_agg_columns(
            entry="min(IF(action_type = 'grant', struct(log_id, performed_by, details), NULL))",
            revoked="bool_or(action_type = 'revoke')",
        )
    )
    should_be_logged = f"granted_at >= {timestamp(logged_since)}"
    finding = f"""CASE
        WHEN resource_id IS NULL THEN IF(revoked, NULL, 'vanished')
        WHEN revoked THEN 'revoked_but_stored'
        WHEN entry IS NULL THEN IF({should_be_logged}, 'unlogged', NULL)
        WHEN NOT entry.performed_by <=> granted_by THEN 'wrong_actor'
        WHEN NOT entry.details <=> {format_template(GRANT_DETAILS)} THEN 'wrong_details' END"""
    return (
        catalog["resource_access"]
        .join(logged_grants, "access_id", "full")
        .selectExpr(
            "access_id", f"{finding} AS finding", "entry.log_id AS grant_log_id"
        )
        .where("finding IS NOT NULL")
    )


def get_first_grant_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Return ``granted_at`` and ``columns`` from the earliest grant entry per ``entity_id``."""
    first_entry_expr = f"min(struct(performed_at AS granted_at, log_id, {', '.join(columns)})) AS entry"
    grants = (
        entries.where("action_type = 'grant'")
        .groupBy("entity_id")
        .agg(F.expr(first_entry_expr))
    )
    return grants.select("entity_id", "entry.*").drop("log_id")


def get_first_revokes(
    entries: DataFrame, grants: DataFrame, *columns: str
) -> DataFrame:
    """Return each revoked grant's ``columns`` and first ``revoked_at`` at or after the grant."""
    revokes = entries.where("action_type = 'revoke'").select(
        "entity_id", "performed_at"
    )
    return (
        lookup(revokes, grants, "entity_id", "inner")
        .where("performed_at >= granted_at")
        .groupBy("entity_id", *columns)
        .agg(F.expr("min(performed_at) AS revoked_at"))
    )


def count_daily_active_grants(catalog: Catalog) -> DataFrame:
    """Count issued, revoked and active grants per document for each day with a change."""
    entries = catalog["audit_logs"].where(DATED_ACCESS_ENTRY)
    parsed_entries = entries.selectExpr("*", f"{LOGGED_RESOURCE_ID} AS resource_id")
    grants = get_first_grant_entries(
        parsed_entries.where("resource_id IS NOT NULL"), "resource_id"
    )
    grants = materialize(grants)
    revokes = get_first_revokes(entries, grants, "resource_id")
    events = grants.selectExpr(
        "resource_id", "granted_at AS time", "true AS starts"
    ).unionByName(
        revokes.selectExpr("resource_id", "revoked_at AS time", "false AS starts")
    )
    daily_counts = events.groupBy(
        "resource_id", F.expr("CAST(time AS date) AS log_day")
    ).agg(
        *build_agg_columns(granted="count_if(starts)", revoked="count_if(NOT starts)")
    )
    # Each window partition has at most one row per calendar day, even for a hot key.
    running_total = (
        "sum(granted - revoked) OVER (PARTITION BY resource_id ORDER BY log_day)"
    )
    return daily_counts.selectExpr("*", f"{running_total} AS in_force")
