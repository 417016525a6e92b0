"""Streaming updates to employees' opt-out flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.schema import TABLES
from grantbook.sources.catalog import Catalog
from grantbook.streaming.runner import StreamTable, maintain_tables, read_stream

ACCESS_SETTINGS = StreamTable(
    "access_settings",
    "employee_id bigint, allow_access int, updated_at timestamp_ntz, last_request_id bigint",
    key=("employee_id",),
)


def stream_access_settings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Update each employee's ``allow_access`` as setting changes arrive.

    The streaming state holds each employee's change with the highest ``request_id``, so a late or
    duplicate request cannot overwrite a newer one.
    """
    employees = Catalog.open(spark, folder)["employees"]
    flag_in_range = TABLES["employees"].field("allow_access").within_limit("flag")
    sets_flag = f"operation = 'update_access_setting' AND {flag_in_range}"
    is_global_restriction = "operation = 'restrict_access' AND target_id IS NULL"
    change_expr = f"""struct(
        request_id AS last_request_id,
        IF({sets_flag}, flag, IF(flag = 1, 0, 1)) AS allow_access,
        request_ts AS updated_at)"""
    latest_changes = (
        read_stream(spark, source or folder, "requests")
        .where(f"({sets_flag}) OR ({is_global_restriction})")
        .groupBy("employee_id")
        .agg(F.expr(f"max({change_expr}) AS change"))
        .select("employee_id", "change.*")
    )
    state = maintain_tables(
        latest_changes,
        output,
        lambda updates, _: {
            ACCESS_SETTINGS: updates.join(employees, "employee_id", "left_semi")
        },
        job="stream_access_settings",
        initial={
            ACCESS_SETTINGS: employees.selectExpr(
                "*", "bigint(NULL) AS last_request_id"
            )
        },
        every=every,
    )
    return ACCESS_SETTINGS.read(state)
