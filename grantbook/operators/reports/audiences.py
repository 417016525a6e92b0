"""Approximate distinct employee counts using mergeable HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from grantbook.operators.staff import get_department_resources
from grantbook.plans.joins import build_agg_columns
from grantbook.sources.catalog import Catalog

# 2^14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
_HLL_LG_CONFIG_K = 14


def _sketch_estimate_expr(sketch_col: str) -> str:
    """Build a SQL expression for a sketch's cardinality estimate, independent of insertion order.

    An unmerged sketch uses a running estimator that depends on insertion order. Merging it with
    itself makes the estimate depend only on its registers.
    """
    return f"hll_sketch_estimate(hll_union({sketch_col}, {sketch_col}))"


def estimate_department_audience(catalog: Catalog) -> DataFrame:
    """Count grants and estimate distinct grantees for each department's documents."""
    owner_departments = get_department_resources(catalog).select(
        "resource_id", "department_id"
    )
    sketch_expr = f"hll_sketch_agg(employee_id, {_HLL_LG_CONFIG_K})"
    return (
        catalog["resource_access"]
        .join(owner_departments, "resource_id")
        .groupBy("department_id")
        .agg(*build_agg_columns(grant_count="count(*)", readers=sketch_expr))
        .selectExpr(
            "department_id",
            "grant_count",
            f"{_sketch_estimate_expr('readers')} AS audience",
        )
    )


def estimate_rolling_active_employees(
    catalog: Catalog, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct active employees over the trailing ``window_days`` for each logged day.

    The log is scanned once to build daily sketches, which are then merged into rolling windows.
    """
    sketch_expr = f"hll_sketch_agg(performed_by, {_HLL_LG_CONFIG_K})"
    daily_sketches = (
        catalog["audit_logs"]
        .where("performed_by IS NOT NULL AND performed_at IS NOT NULL")
        .selectExpr("CAST(performed_at AS date) AS day", "performed_by")
        .groupBy("day")
        .agg(*build_agg_columns(entries="count(*)", actors=sketch_expr))
    )
    window_aggs = {
        f"active_{n}d": f"hll_union_agg(IF(age < {n}, actors, NULL))"
        for n in window_days
    }
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
        )
        .selectExpr("*", "date_add(day, age) AS log_day")
        .groupBy("log_day")
        .agg(
            *build_agg_columns(entries="max(IF(age = 0, entries, NULL))", **window_aggs)
        )
        .where("entries IS NOT NULL")
        .selectExpr(
            "log_day",
            "entries",
            *(f"{_sketch_estimate_expr(name)} AS {name}" for name in window_aggs),
        )
    )
