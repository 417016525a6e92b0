"""Skew-tolerant window computations: row numbers, running totals and previous values.

A window function sorts each group in a single task, which fails when one group holds a large share
of the data. This module range-partitions large groups into slices of consecutive rows. The window
runs within each slice, and a small broadcast table carries over the results of earlier slices. The
result is identical to that of a regular window function.

Throughout, ``partition_by`` names the grouping columns, and ``order_by`` lists SQL expressions that
sort ascending with nulls first. Together they must uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.plans.joins import build_agg_columns
from grantbook.plans.lineage import counted, materialize_with_metrics

# Session config key for the minimum number of rows per slice.
MIN_SLICE_ROWS_CONF = "spark.grantbook.minSliceRows"

SLICE_COLUMN = "_slice"

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32


def with_row_number(
    df: DataFrame,
    output_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group."""
    return with_running_values(
        df, partition_by, order_by, totals={output_col: "1"}, at_most=at_most
    )


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number as ``position``.

    No slicing is needed because Spark applies the limit in every task before the shuffle.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_expr} AS position").where(
        f"position <= {int(limit)}"
    )


def with_running_values(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    at_most: int | None = None,
    written_rows: int | None = None,
) -> DataFrame:
    """Add running totals and previous values, given as SQL expressions keyed by output column.

    ``totals`` sums a non-null expression up to and including each row. ``previous`` takes an
    expression's last non-null value before each row. ``at_most`` is an optional upper bound on
    group size, which avoids counting small inputs. If ``df`` is already materialized, pass its row
    count as ``written_rows`` to avoid writing it again.
    """
    totals, previous = totals or {}, previous or {}
    input_cols = df.columns
    sort_exprs = {
        f"_order_{i}": expr for i, expr in enumerate(order_by) if expr not in input_cols
    }
    df = df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in sort_exprs.items()))
    order_by = [
        expr if expr in input_cols else f"_order_{i}" for i, expr in enumerate(order_by)
    ]
    df, is_sliced = assign_slices(df, partition_by, order_by, at_most, written_rows)
    window_spec = f"PARTITION BY {', '.join([*partition_by, SLICE_COLUMN])} ORDER BY {', '.join(order_by)}"
    windowed_df = df.selectExpr(
        "*",
        *(
            f"sum({expr}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, expr in totals.items()
        ),
        *(
            f"last({expr}, true) {_over_preceding_rows(window_spec)} AS {name}"
            for name, expr in previous.items()
        ),
    )
    if not is_sliced:
        return windowed_df.select(*input_cols, *totals, *previous)

    last_value_exprs = {
        name: f"max_by({expr}, IF({expr} IS NULL, NULL, {_as_struct(order_by)}))"
        for name, expr in previous.items()
    }
    slice_aggs_df = (
        df.where(f"{SLICE_COLUMN} >= 0")
        .groupBy("_group", SLICE_COLUMN)
        .agg(
            *build_agg_columns(
                **{name: f"sum({expr})" for name, expr in totals.items()},
                **last_value_exprs,
            )
        )
    )
    over_preceding_slices = _over_preceding_rows(
        f"PARTITION BY _group ORDER BY {SLICE_COLUMN}"
    )
    carryover_df = slice_aggs_df.selectExpr(
        "_group",
        SLICE_COLUMN,
        *(f"sum({name}) {over_preceding_slices} AS _carried_{name}" for name in totals),
        *(
            f"last({name}, true) {over_preceding_slices} AS _carried_{name}"
            for name in previous
        ),
    )
    # Safe to broadcast: one row per slice, and the shuffle partition count bounds the slice count.
    return windowed_df.join(
        F.broadcast(carryover_df), ["_group", SLICE_COLUMN], "left"
    ).selectExpr(
        *input_cols,
        *(f"{name} + coalesce(_carried_{name}, 0) AS {name}" for name in totals),
        *(f"coalesce({name}, _carried_{name}) AS {name}" for name in previous),
    )


def assign_slices(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    at_most: int | None = None,
    written_rows: int | None = None,
) -> tuple[DataFrame, bool]:
    """Return ``df`` with ``SLICE_COLUMN`` added, and whether any group was split.

    In a split group, the column numbers ranges of consecutive rows from 0. Otherwise it is -1.
    """
    conf = df.sparkSession.conf
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_CONF, "500000"))
    df = df.selectExpr("*", f"-1 AS {SLICE_COLUMN}")
    if at_most is not None and at_most <= min_slice_rows:
        return df, False

    df, row_count = counted(df) if written_rows is None else (df, written_rows)
    num_slices = _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = max(min_slice_rows, row_count // num_slices)
    if row_count <= rows_per_slice:
        return df, False

    keyed_df = df.selectExpr(
        "*", f"{_as_struct(partition_by or [SLICE_COLUMN])} AS _group"
    )
    boundaries_df, metrics = materialize_with_metrics(
        _sample_slice_boundaries(keyed_df, order_by, rows_per_slice),
        most="max(size(_cuts))",
    )
    if metrics["most"] is None:
        return df, False

    # Safe to broadcast: about ``num_slices`` boundaries in total, regardless of data size.
    sliced_df = keyed_df.join(F.broadcast(boundaries_df), "_group", "left")
    sliced_df = sliced_df.withColumn(SLICE_COLUMN, F.expr("IF(_cuts IS NULL, -1, 0)"))
    # Binary search for the number of boundaries below each row's sort key.
    for bit in reversed(range(metrics["most"].bit_length())):
        probe_index = f"{SLICE_COLUMN} + {2**bit}"
        is_below = f"try_element_at(_cuts, {probe_index}) < {_as_struct(order_by)}"
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN, F.expr(f"IF({is_below}, {probe_index}, {SLICE_COLUMN})")
        )
    return sliced_df.drop("_cuts"), True


def _sample_slice_boundaries(
    keyed_df: DataFrame, order_by: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return each large group's sorted boundary keys, about ``rows_per_slice`` rows apart.

    Boundaries come from a sample of ``_SAMPLES_PER_SLICE`` keys per slice. Sampling only affects
    how the work is partitioned, not the results.
    """
    stride = max(1, rows_per_slice // _SAMPLES_PER_SLICE)
    return (
        keyed_df.selectExpr("_group", f"{_as_struct(order_by)} AS _key")
        .where(f"pmod(xxhash64(_group, _key), {stride}) = 0")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _group ORDER BY _key) AS _rank"
        )
        .where(f"_rank % {rows_per_slice // stride} = 0")
        .groupBy("_group")
        .agg(F.expr("sort_array(collect_list(_key)) AS _cuts"))
    )


def _as_struct(exprs: Sequence[str]) -> str:
    return f"struct({', '.join(f'{expr} AS k{i}' for i, expr in enumerate(exprs))})"


def _over_preceding_rows(window_spec: str) -> str:
    return f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
