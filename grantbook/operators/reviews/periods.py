"""Access validity periods per document and employee, with point-in-time and range filters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from grantbook.functions.audit import (
    DATED_ACCESS_ENTRY,
    LOGGED_GRANTEE_ID,
    LOGGED_RESOURCE_ID,
)
from grantbook.functions.times import timestamp
from grantbook.operators.reviews.audit_trail import (
    get_first_grant_entries,
    get_first_revokes,
)
from grantbook.plans.joins import build_agg_columns, union_all
from grantbook.plans.lineage import counted, materialize
from grantbook.plans.ordering import with_running_values
from grantbook.sources.catalog import Catalog

_PAIR_KEY = ["resource_id", "employee_id"]


def build_access_periods(catalog: Catalog) -> DataFrame:
    """Return the maximal continuous access periods for each document-employee pair.

    Overlapping or adjacent grants are merged. A null ``valid_from`` means an unbounded start, and
    a null ``valid_to`` means no known end. ``grants`` counts the merged grants, and ``still_held``
    indicates whether any of them is still stored.

    A sweep line processes each pair's start and end events in time order, opening a period whenever
    no grant was active. It uses two running totals, so even a hot key is split across tasks.
    """
    events_expr = """stack(2, granted_at, 1L, 0L, is_stored, revoked_at, 0L, 1L, false)
        AS (time, starts, ends, is_stored)"""
    events, event_count = counted(
        get_grant_lifetimes(catalog)
        .selectExpr(*_PAIR_KEY, events_expr)
        .where("starts = 1 OR time IS NOT NULL")
        .groupBy(*_PAIR_KEY, "time")
        .agg(
            *build_agg_columns(
                starts="sum(starts)", ends="sum(ends)", is_stored="bool_or(is_stored)"
            )
        )
    )
    for running_total in (
        {"in_force": "starts - ends"},
        {"period": "int(in_force = starts - ends)"},
    ):
        events = with_running_values(
            events, _PAIR_KEY, ["time"], totals=running_total, at_most=event_count
        )
    period_aggs = build_agg_columns(
        valid_from="IF(bool_or(time IS NULL), NULL, min(time))",
        valid_to="IF(sum(starts) = sum(ends), max(time), NULL)",
        grants="sum(starts)",
        still_held="bool_or(is_stored)",
    )
    return events.groupBy(*_PAIR_KEY, "period").agg(*period_aggs).drop("period")


def get_grant_lifetimes(catalog: Catalog) -> DataFrame:
    """Return every stored or logged grant with ``granted_at``, ``revoked_at`` and ``is_stored``.

    Stored grants are open-ended, regardless of the audit log. A deleted grant runs from its first
    parseable log entry to the first revocation at or after that time, if any.
    """
    grants = catalog["resource_access"]
    entries = catalog["audit_logs"].where(DATED_ACCESS_ENTRY)
    parsed_entries = entries.selectExpr(
        "*",
        f"{LOGGED_RESOURCE_ID} AS resource_id",
        f"{LOGGED_GRANTEE_ID} AS employee_id",
    ).where("resource_id IS NOT NULL")
    stored_ids = grants.selectExpr("access_id AS entity_id")
    deleted_grants = get_first_grant_entries(parsed_entries, *_PAIR_KEY).join(
        stored_ids, "entity_id", "left_anti"
    )
    deleted_grants = materialize(deleted_grants)
    logged_lifetimes = deleted_grants.join(
        get_first_revokes(entries, deleted_grants), "entity_id", "left"
    ).drop("entity_id")
    return union_all(
        [
            grants.selectExpr(*_PAIR_KEY, "granted_at", "true AS is_stored"),
            logged_lifetimes.selectExpr("*", "false AS is_stored"),
        ]
    )


def filter_overlapping_periods(
    periods: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Return ``periods`` overlapping ``[start, end]``, or just ``start`` if ``end`` is None."""
    return periods.where(
        f"""(valid_from IS NULL OR valid_from <= {timestamp(end or start)})
        AND (valid_to IS NULL OR valid_to >= {timestamp(start)})"""
    )
