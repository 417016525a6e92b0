"""Streaming jobs for grants and grant requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.operators.changes.access import (
    GRANT_RULES,
    enrich_grant_requests,
    grant_resource_access,
)
from grantbook.operators.changes.timeline import StoredRows, Timeline
from grantbook.operators.integrity.rules import ACCEPTED, REJECTED, classify_requests
from grantbook.operators.staff import get_named_members
from grantbook.plans.joins import build_agg_columns, anti_join_history
from grantbook.plans.lineage import materialize
from grantbook.sources.catalog import Catalog
from grantbook.sources.output import Manifest, OutputFolder
from grantbook.sources.requests import select_requests
from grantbook.streaming.held_pairs import GrantPairIndex
from grantbook.streaming.runner import (
    Changes,
    StreamTable,
    maintain_tables,
    read_stream,
)

ACCESS_COUNTS = StreamTable(
    "access_counts",
    """employee_id bigint, employee_name string, department string, access_count bigint,
       manager_granted_count bigint, last_granted_at timestamp_ntz""",
    key=("employee_id",),
)
NEW_GRANTS = StreamTable(
    "new_grants",
    """resource_id bigint, employee_id bigint, request_id bigint, granted_by bigint,
       granted_at timestamp_ntz, is_manager_granted int""",
    key=("resource_id", "employee_id"),
    probed=True,
)
REJECTED_GRANTS = StreamTable(
    "rejected_grants",
    """request_id bigint, request_ts timestamp_ntz, resource_id bigint, owner_id bigint,
       employee_id bigint, actor_id bigint, error_code string, error_message string""",
)


def stream_access_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Maintain a running count of grants per employee.

    Employees come from the catalog, but only grants in the source are counted. The streaming
    state is one row of counters per grantee.
    """
    employees = get_named_members(Catalog.open(spark, folder))
    initial_counts = employees.selectExpr(
        "*",
        "0L AS access_count",
        "0L AS manager_granted_count",
        "CAST(NULL AS timestamp_ntz) AS last_granted_at",
    )
    aggregations = build_agg_columns(
        access_count="count(*)",
        manager_granted_count="count_if(is_manager_granted = 1)",
        last_granted_at="max(granted_at)",
    )
    grants = read_stream(spark, source or folder, "resource_access")
    state = maintain_tables(
        grants.groupBy("employee_id").agg(*aggregations),
        output,
        lambda updates, _: {ACCESS_COUNTS: employees.join(updates, "employee_id")},
        job="stream_access_counts",
        initial={ACCESS_COUNTS: initial_counts},
        every=every,
    )
    return ACCESS_COUNTS.read(state)


def stream_grant_requests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Validate incoming grant requests against the stored catalog.

    Each resource-employee pair's grant comes from its valid request with the lowest id, so a late
    request can replace it. Each invalid request is written to ``rejected_grants`` once.
    """
    requests = select_requests(
        read_stream(spark, source or folder, "requests"),
        grant_resource_access.operation,
        "request_ts",
        *grant_resource_access.arguments,
    )
    output = OutputFolder(spark, output).uri
    grant_index = GrantPairIndex(Catalog.open(spark, folder), output)
    key_columns = list(NEW_GRANTS.key)

    def compute_changes(batch: DataFrame, state: Manifest) -> Changes:
        referenced_rows = StoredRows(
            grant_index.catalog_for(batch.select(key_columns)), batch, batch.count()
        )
        enriched = enrich_grant_requests(Timeline(referenced_rows), batch.distinct())
        candidates = enriched.selectExpr("*", "false AS taken")
        classified = materialize(classify_requests(candidates, GRANT_RULES))
        grant_fields = "request_id, actor_id AS granted_by, request_ts AS granted_at, is_manager_granted"
        valid = classified.where(ACCEPTED)
        earliest = valid.groupBy(*key_columns).agg(
            F.expr(f"min(struct({grant_fields})) AS first")
        )
        existing = NEW_GRANTS.rows_for(state, valid)
        upserts = (
            earliest.select(*key_columns, "first.*")
            .join(
                existing.selectExpr(*key_columns, "request_id AS held_id"),
                key_columns,
                "left",
            )
            .where("held_id IS NULL OR request_id < held_id")
        )
        rejected = anti_join_history(
            classified.where(REJECTED), REJECTED_GRANTS.read(state), "request_id"
        )
        return {NEW_GRANTS: upserts, REJECTED_GRANTS: rejected}

    state = maintain_tables(
        requests, output, compute_changes, job="stream_grant_requests", every=every
    )
    return NEW_GRANTS.read(state)
