"""Shared utilities for top-k search: size-bounded query blocks and a top-k accumulator."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.llm.tasks import Columns, map_batches
from grantbook.plans.lineage import materialize, materialize_with_metrics
from grantbook.plans.ordering import with_running_values, top_n_per_group

T = TypeVar("T")

MIN_SCORE = np.iinfo(np.int64).min


class QueryBlocks:
    """An iterable that collects a DataFrame of queries in size-bounded blocks.

    ``size`` is a SQL expression with a positive value. Its sum over a block, excluding the last
    row, is less than ``limit``. ``rows`` is the full DataFrame with a unique ``query`` id added.
    """

    def __init__(self, queries_df: DataFrame, size: str, limit: int):
        self.rows, metrics = materialize_with_metrics(
            queries_df.selectExpr(
                "*", "monotonically_increasing_id() AS query", f"{size} AS _size"
            ),
            count="count(*)",
            total="coalesce(sum(_size), 0)",
        )
        self._limit = limit
        self._count = metrics["count"]
        self._total = metrics["total"]

    def __iter__(self) -> Iterator[pa.Table]:
        offsets_df = self.rows.withColumn("_end", F.col("_size"))
        if self._total > self._limit:
            cumulative_df = with_running_values(
                self.rows, [], ["query"], totals={"_end": "_size"}, at_most=self._count
            )
            offsets_df = materialize(cumulative_df)
        for start in range(0, self._total, self._limit):
            block_filter = f"_end - _size BETWEEN {start} AND {start + self._limit - 1}"
            if block := offsets_df.where(block_filter).drop("_end", "_size").toArrow():
                yield block.combine_chunks()


class TopK:
    """The running top ``k`` ids by score for each of ``count`` queries. Lower ids win ties."""

    def __init__(self, count: int, k: int):
        self.k = k
        self._scores = np.full((count, k), MIN_SCORE)
        self._ids = np.zeros((count, k), np.int64)

    @property
    def thresholds(self) -> np.ndarray:
        """The k-th highest score per query, or ``MIN_SCORE`` until it has ``k`` results."""
        return self._scores[:, -1]

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        kth_scores = self._scores[queries, -1]
        qualifies = (scores > kth_scores) | (scores == kth_scores) & (
            ids < self._ids[queries, -1]
        )
        updated_queries = np.unique(queries[qualifies])
        queries = np.append(np.repeat(updated_queries, self.k), queries[qualifies])
        scores = np.append(self._scores[updated_queries], scores[qualifies])
        ids = np.append(self._ids[updated_queries], ids[qualifies])
        order = np.lexsort((ids, ~scores, queries))
        top_indices = order[
            np.searchsorted(queries[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        self._scores[updated_queries], self._ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )

    def columns(self) -> Columns:
        """Return the query index, id and score of every result."""
        is_filled = self._scores > MIN_SCORE
        return [np.nonzero(is_filled)[0], self._ids[is_filled], self._scores[is_filled]]


def scan_with_broadcast(
    df: DataFrame,
    block: T,
    scan: Callable[[T, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    reduce: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Broadcast ``block``, ``scan`` each partition of ``df`` with it, and ``reduce`` the results.

    The output is materialized before the broadcast is destroyed, so executors hold only one block
    at a time.
    """
    broadcast_block = df.sparkSession.sparkContext.broadcast(block)
    try:
        return materialize(
            reduce(
                map_batches(
                    df, lambda batches: scan(broadcast_block.value, batches), schema
                )
            )
        )
    finally:
        broadcast_block.destroy()


def search_top_k(
    df: DataFrame,
    block: T,
    search: Callable[[T, Iterator[pa.RecordBatch]], TopK],
    k: int,
) -> DataFrame:
    """Return the global top ``k`` for each query in a block as ``(slot, id, score, position)``.

    ``slot`` is the query's index in :class:`TopK`. Each task emits at most ``k`` rows per query.
    """
    return scan_with_broadcast(
        df,
        block,
        lambda queries, batches: [search(queries, batches).columns()],
        "slot long, id long, score long",
        lambda candidates_df: top_n_per_group(
            candidates_df, ["slot"], ["score DESC", "id"], k
        ),
    )
