"""Consistency checks and as-of joins on document version history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.plans.joins import build_agg_columns, union_all, with_counts
from grantbook.plans.ordering import with_running_values
from grantbook.sources.catalog import Catalog


def find_history_anomalies(catalog: Catalog) -> DataFrame:
    """Return documents with duplicate, missing or out-of-order versions, or a stale title."""
    versions = catalog["resource_versions"]
    with_previous = with_running_values(
        versions.select("resource_id", "version_id", "version_number", "created_at"),
        ["resource_id"],
        ["version_number", "version_id"],
        previous={"before": "struct(version_number, created_at)"},
    )
    is_duplicate = "version_number <=> before.version_number"
    summary = with_previous.groupBy("resource_id").agg(
        *build_agg_columns(
            versions="count(*)",
            latest_number="max(version_number)",
            repeated_numbers=f"count_if({is_duplicate})",
            missing_numbers=(
                f"greatest(max(version_number), 0) - count_if(version_number > 0 AND NOT {is_duplicate})"
            ),
            time_reversals="count_if(created_at < before.created_at)",
            version_id="max(struct(version_number, version_id)).version_id",
        )
    )
    return (
        summary.join(catalog["resources"].select("resource_id", "title"), "resource_id")
        .join(versions.selectExpr("version_id", "title AS latest_title"), "version_id")
        .selectExpr(
            *summary.drop("version_id").columns, "title != latest_title AS title_stale"
        )
        .where(
            "title_stale OR greatest(repeated_numbers, missing_numbers, time_reversals) > 0"
        )
    )


def match_comments_to_versions(catalog: Catalog) -> DataFrame:
    """Return the version current at each comment's creation and the number of later versions.

    This as-of join unions comments and versions into one timeline per document, so the cost scales
    with the sum of their row counts rather than the product.
    """
    versions = catalog["resource_versions"].where("created_at IS NOT NULL")
    versions = versions.selectExpr(
        "resource_id", "created_at", "struct(version_number, version_id) AS version"
    )
    comments = catalog["resource_comments"].select(
        "resource_id", "created_at", "comment_id"
    )
    # Versions have a null comment_id, so they sort before comments with the same timestamp.
    timeline = with_running_values(
        union_all([versions, comments]),
        ["resource_id"],
        ["created_at", "comment_id", "version"],
        totals={"so_far": "IF(comment_id IS NULL, 1, 0)"},
        previous={"latest": "version"},
    )
    comment_versions = timeline.where("comment_id IS NOT NULL")
    return with_counts(
        comment_versions, versions, "resource_id", in_all="count(*)"
    ).selectExpr(
        "comment_id",
        "resource_id",
        "latest.version_id",
        "latest.version_number",
        "IF(created_at IS NULL, NULL, in_all - so_far) AS later_versions",
    )
