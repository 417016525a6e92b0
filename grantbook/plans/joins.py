"""Join helpers that handle key skew on the left side."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A single id, a one-column DataFrame of ids, or None for all ids.
Ids = int | DataFrame | None


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` so that adaptive query execution can split skewed partitions.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle.
    A ``lookup_df`` that was just grouped by the join key needs no shuffle, so all ``rows`` of a hot
    key would go to one task. Wrapping its key in a no-op expression forces the shuffle, which
    moves one row per key. A small ``lookup_df`` is broadcast as usual.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    rekeyed_df = lookup_df.selectExpr(
        *(
            f"greatest({name}, {name}) AS {name}" if name in join_keys else name
            for name in lookup_df.columns
        )
    )
    return rows.join(rekeyed_df, join_keys, how)


def join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_count_col: str,
    right_count_col: str | None = None,
    rows_per_block: int = 256,
) -> DataFrame:
    """Inner join on ``key``, salting both sides to spread many-to-many hot keys across all tasks.

    Spark sizes tasks by their input, so it cannot detect that a few rows will produce many pairs.
    Each side's rows for a key are hashed into blocks, and every pair of blocks gets its own salted
    join key. A row is replicated once per block of the other side, so the number of blocks is
    capped to give each task only a few block pairs.

    ``left_count_col`` and ``right_count_col`` name columns that estimate the key's row count on
    each side. Both sides must have these columns, with the same values in all rows of a key.
    ``right_count_col`` defaults to ``left_count_col``.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count_cols = {
        "_left_block": left_count_col,
        "_right_block": right_count_col or left_count_col,
    }
    target_blocks = {
        side: f"(1 + {count_col} div {rows_per_block})"
        for side, count_col in count_cols.items()
    }
    join_keys = [key, *count_cols]
    max_pairs = 8 * num_partitions

    def build_block_count_expr(side: str, other_side: str) -> str:
        return f"least({target_blocks[side]}, greatest({isqrt(max_pairs)}, {max_pairs} div {target_blocks[other_side]}))"

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salted_df = rows.selectExpr(
            "*",
            f"pmod(xxhash64(*), {build_block_count_expr(side, other_side)}) AS {side}",
            f"explode(sequence(0L, {build_block_count_expr(other_side, side)} - 1)) AS {other_side}",
        )
        return salted_df.drop(*count_cols.values()).repartition(
            num_partitions, *join_keys
        )

    joined_df = salt_and_replicate(left, join_keys[1], join_keys[2]).join(
        salt_and_replicate(right, join_keys[2], join_keys[1]), join_keys
    )
    return joined_df.drop(*count_cols)


def mark_found(rows: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add Boolean ``flag_col``, true for rows with a match in ``keys_df``, which must be distinct."""
    joined_df = lookup(
        rows, keys_df.selectExpr("*", f"true AS {flag_col}"), keys_df.columns
    )
    return joined_df.withColumn(flag_col, F.expr(f"{flag_col} IS NOT NULL"))


def filter_by_ids(rows: DataFrame, key: str, ids: Ids) -> DataFrame:
    """Return the ``rows`` whose ``key`` is in ``ids``, or all rows if ``ids`` is None."""
    if ids is None:
        return rows
    if isinstance(ids, DataFrame):
        return lookup(rows, ids.toDF(key).distinct(), key, "left_semi")
    return rows.where(F.col(key) == ids)


def anti_join_history(rows: DataFrame, history_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is not in ``history_df``.

    Intended for a large history table with mostly increasing keys. The minimum key of ``rows`` is
    pushed down to the scan, which then skips older files.
    """
    min_key = rows.selectExpr(f"min({key})").scalar()
    return rows.join(
        history_df.select(key).where(F.col(key) >= min_key), key, "left_anti"
    )


def with_counts(
    rows: DataFrame, facts_df: DataFrame, on: str, **counts: str
) -> DataFrame:
    """Add SQL aggregates of ``facts_df`` grouped by ``on``, defaulting to 0 for unmatched rows.

    The facts are aggregated before the join, so a hot key is shuffled once per task and join
    fan-out cannot inflate the counts.
    """
    counts_df = facts_df.groupBy(on).agg(*build_agg_columns(**counts))
    return lookup(rows, counts_df, on).fillna(0, list(counts))


def with_counts_by_unique_key(
    rows: DataFrame, facts_df: DataFrame, key: str, **counts: str
) -> DataFrame:
    """Like :func:`with_counts`, for a ``key`` that is unique in ``rows``, so the join has no skew.

    No shuffle is needed if both sides are bucketed by ``key``.
    """
    counts_df = facts_df.groupBy(key).agg(*build_agg_columns(**counts))
    return rows.join(counts_df, key, "left").fillna(0, list(counts))


def build_agg_columns(**values: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in values.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
