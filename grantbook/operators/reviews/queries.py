"""Review queries over a catalogue folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.reviews import audit_trail, grants, history
from grantbook.sources.catalog import Catalog


def effective_access(spark: SparkSession, folder: str) -> DataFrame:
    """List the employees with access to each document, and whether by ownership or by grant."""
    return grants.get_access_rights(Catalog.open(spark, folder))


def audit_stored_grants(spark: SparkSession, folder: str) -> DataFrame:
    """List grants that violate the current rules or have an incorrect manager flag."""
    return grants.find_grant_violations(Catalog.open(spark, folder))


def manager_access_review(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """List grants unused for over a year, with the grantee's manager as reviewer."""
    return grants.find_idle_grants(Catalog.open(spark, folder), as_of)


def activity_without_access(spark: SparkSession, folder: str) -> DataFrame:
    """Find document activity by employees who had no access at the time."""
    return grants.find_unauthorised_activity(Catalog.open(spark, folder))


def grant_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hops from the document owner to the grantee for each grant."""
    return grants.trace_grant_provenance(Catalog.open(spark, folder))


def reconcile_grants_with_log(
    spark: SparkSession, folder: str, logged_since: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """List discrepancies between stored grants and the audit log."""
    return audit_trail.find_audit_discrepancies(
        Catalog.open(spark, folder), logged_since
    )


def logged_grants_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct daily grant counts per document from the audit log."""
    return audit_trail.count_daily_active_grants(Catalog.open(spark, folder))


def check_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents with inconsistent version numbering or a stale title."""
    return history.find_history_anomalies(Catalog.open(spark, folder))


def comment_version_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Match each comment to the document version that was current when it was written."""
    return history.match_comments_to_versions(Catalog.open(spark, folder))
