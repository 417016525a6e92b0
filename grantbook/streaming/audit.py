"""Streaming jobs that monitor the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.functions.audit import DATED_ACCESS_ENTRY
from grantbook.functions.times import hour_start
from grantbook.plans.joins import build_agg_columns
from grantbook.plans.lineage import materialize
from grantbook.sources.output import Manifest
from grantbook.streaming.runner import (
    DELETED_COLUMN,
    Changes,
    StreamTable,
    maintain_tables,
    read_stream,
)

_SESSION_GAP = "INTERVAL 30 MINUTES"
_QUICK_REVOKE_INTERVAL = "INTERVAL 24 HOURS"

HOURLY_ACTIVITY = StreamTable(
    "hourly_activity",
    """hour_start timestamp_ntz, action_type string, entity_type string, entries bigint,
       unattributed bigint, first_at timestamp_ntz, last_at timestamp_ntz""",
    key=("hour_start", "action_type", "entity_type"),
)
SESSIONS = StreamTable(
    "sessions",
    """employee_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
       entries bigint, grants bigint""",
    key=("employee_id", "session_start"),
)
ACCESS_ENTRIES = StreamTable(
    "access_entries",
    """log_id bigint, action_type string, entity_id bigint, performed_by bigint,
       performed_at timestamp_ntz""",
)
QUICK_REVOKES = StreamTable(
    "quick_revokes",
    """grant_log_id bigint, revoke_log_id bigint, access_id bigint, granted_by bigint,
       revoked_by bigint, granted_at timestamp_ntz, revoked_at timestamp_ntz""",
)


def stream_audit_hourly_activity(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Count incoming audit entries by hour, action type and entity type.

    The streaming state grows with the hours covered, not with the number of entries.
    """
    aggregations = build_agg_columns(
        entries="count(*)",
        unattributed="count_if(performed_by IS NULL)",
        first_at="min(performed_at)",
        last_at="max(performed_at)",
    )
    hourly = (
        read_stream(spark, source or folder, "audit_logs")
        .where("performed_at IS NOT NULL")
        .selectExpr("*", f"{hour_start('performed_at')} AS hour_start")
        .groupBy(*HOURLY_ACTIVITY.key)
        .agg(*aggregations)
    )
    state = maintain_tables(
        hourly,
        output,
        lambda updates, _: {HOURLY_ACTIVITY: updates},
        job="stream_audit_hourly_activity",
        every=every,
    )
    return HOURLY_ACTIVITY.read(state)


def stream_audit_sessions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Sessionize each employee's audit entries, splitting on gaps of over 30 minutes.

    An arbitrarily late entry may extend a session or merge two. Spark's ``session_window`` would
    need a watermark, or rewrite all sessions in each batch, so the output table holds the state.
    """
    entries = (
        read_stream(spark, source or folder, "audit_logs")
        .where("performed_by IS NOT NULL AND performed_at IS NOT NULL")
        .selectExpr(
            "performed_by AS employee_id",
            "performed_at AS session_start",
            "performed_at AS session_end",
            "1L AS entries",
            "IF(action_type = 'grant', 1L, 0L) AS grants",
        )
    )
    state = maintain_tables(
        entries, output, _merge_sessions, job="stream_audit_sessions", every=every
    )
    return SESSIONS.read(state)


def _merge_sessions(entries: DataFrame, state: Manifest) -> Changes:
    """Merge single-entry sessions with the stored sessions that they may affect.

    Entries in the same half hour always share a session. Pre-aggregating them leaves at most
    48 rows per employee per day to sort, however skewed the input is.
    """
    aggregations = build_agg_columns(
        session_start="min(session_start)",
        session_end="max(session_end)",
        entries="sum(entries)",
        grants="sum(grants)",
    )
    half_hour = F.expr(
        f"struct({hour_start('session_start')}, minute(session_start) < 30) AS slot"
    )
    partial_sessions = (
        entries.groupBy("employee_id", half_hour).agg(*aggregations).drop("slot")
    )

    # session_end never decreases, so this filter cannot hide the latest version of a row.
    cutoff = entries.selectExpr(f"min(session_start) - {_SESSION_GAP}").scalar()
    employee_ids = entries.select("employee_id").distinct()
    stored_sessions = SESSIONS.read(
        state,
        lambda df: df.where(df.session_end >= cutoff).join(employee_ids, "employee_id"),
    )

    window = "PARTITION BY employee_id ORDER BY session_start"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_end = f"max(session_end) OVER ({preceding_window})"
    sessions = materialize(
        partial_sessions.unionByName(stored_sessions)
        .selectExpr("*", f"session_start > {previous_end} + {_SESSION_GAP} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window}) AS session")
        .groupBy("employee_id", "session")
        .agg(*aggregations)
        .drop("session")
    )
    upserts = sessions.join(stored_sessions, sessions.columns, "left_anti")
    deletes = stored_sessions.join(sessions, list(SESSIONS.key), "left_anti")
    return {
        SESSIONS: upserts.selectExpr("*", f"false AS {DELETED_COLUMN}").unionByName(
            deletes.selectExpr("*", f"true AS {DELETED_COLUMN}")
        )
    }


def stream_quick_revokes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Emit an alert for every grant entry followed by a revoke entry within 24 hours.

    Entries may arrive out of order and arbitrarily late. They are buffered in an output table,
    because a stream-stream join would have to hold all of them in executor state.
    """
    entries = read_stream(spark, source or folder, "audit_logs").where(
        DATED_ACCESS_ENTRY
    )
    entries = entries.drop("entity_type", "details")
    state = maintain_tables(
        entries, output, _match_revokes, job="stream_quick_revokes", every=every
    )
    return QUICK_REVOKES.read(state)


def _match_revokes(entries: DataFrame, state: Manifest) -> Changes:
    """Store the batch's entries and emit the grant-revoke pairs that they complete."""
    cutoff = entries.selectExpr(
        f"min(performed_at) - {_QUICK_REVOKE_INTERVAL}"
    ).scalar()
    history = ACCESS_ENTRIES.read(state)
    candidates = history.where(history.performed_at >= cutoff).join(
        entries.select("entity_id").distinct(), "entity_id", "left_semi"
    )
    alerts = _join_quick_revokes(entries, entries.unionByName(candidates))
    alerts = alerts.unionByName(_join_quick_revokes(candidates, entries))
    return {ACCESS_ENTRIES: entries, QUICK_REVOKES: alerts}


def _join_quick_revokes(grant_source: DataFrame, revoke_source: DataFrame) -> DataFrame:
    """Join grants to the revokes that follow within 24 hours.

    Including the day in the join key avoids a quadratic join for ids with a long history.
    """
    grants = grant_source.where("action_type = 'grant'").selectExpr(
        "entity_id AS access_id",
        "explode(array(date(performed_at), date(performed_at) + 1)) AS day",
        "log_id AS grant_log_id",
        "performed_by AS granted_by",
        "performed_at AS granted_at",
    )
    revokes = revoke_source.where("action_type = 'revoke'").selectExpr(
        "entity_id AS access_id",
        "date(performed_at) AS day",
        "log_id AS revoke_log_id",
        "performed_by AS revoked_by",
        "performed_at AS revoked_at",
    )
    pairs = grants.join(revokes, ["access_id", "day"])
    return pairs.where(
        f"revoked_at BETWEEN granted_at AND granted_at + {_QUICK_REVOKE_INTERVAL}"
    )
