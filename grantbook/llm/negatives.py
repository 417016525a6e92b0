"""Exact hard negative mining for contrastive training, using threshold joins.

A hard negative has a different label from its anchor and scores close to a positive, but no higher,
since rows that outscore a positive are often mislabelled. Positives and negatives are both the
top-k rows within a score *window*. Each task joins its rows to a block of anchors at a high
threshold (:mod:`grantbook.llm.threshold_join`), then lowers it for anchors whose windows are not
yet full. Once a window is full, its k-th best score becomes its threshold.

Each block of anchors requires two scans of the vectors, which are never shuffled. A task emits only
the top-k rows per window, regardless of how many duplicate vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.llm.ranking import MIN_SCORE, TopK, QueryBlocks, search_top_k
from grantbook.llm.threshold_join import InvertedIndex, BandedVectors
from grantbook.plans.joins import union_all
from grantbook.plans.lineage import materialize
from grantbook.session import prepare

# Size of each broadcast block of anchors.
BLOCK_BYTES = 16 << 20

# Inner products fit in a long when vector norms are below this limit.
_MAX_NORM = 2.0**31
_MAX_SCORE = np.iinfo(np.int64).max

# Each step sets the threshold this fraction of the maximum possible score below the top of the
# anchor's highest window. After the last step, it drops to the bottom of the lowest window.
_THRESHOLD_SCHEDULE = (0.25, 0.5, 0.7, 0.85, 1.0)

_ANCHOR_BATCH_SIZE = 128
_ROW_BATCH_SIZE = 4096

_RESULT_SCHEMA = """anchor_id long, positive_id long, rank int, negative_id long, positive_score long,
    negative_score long"""


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """Mine training triplets from a table of ``vec_id``, ``label`` and ``embedding``.

    Each component x is quantized to ``floor(scale * x)``. Rows are ranked by descending inner
    product with the anchor, then by ascending ``vec_id``. Each of an anchor's top ``positives``
    same-label rows is paired with the top ``negatives`` different-label rows that score within
    ``window_percent`` of that positive, or all of them if there are fewer. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is excluded if its id, label or vector is null, a component is null or non-finite, or its
    scaled norm reaches 2**31, where scores would overflow. Shorter vectors, including empty ones,
    are zero-padded. Anchors are deduplicated. Other duplicate rows are ranked individually, but a
    row is never paired with an anchor that has the same id.
    """
    if (
        min(positives, negatives) < 1
        or not 0 <= window_percent[0] <= window_percent[1] <= 100
    ):
        raise ValueError(
            "counts must be positive, and the window must lie within 0 to 100 percent"
        )
    spark = prepare(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>").alias("vector")
    rows = embeddings.where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL"
    )
    columns = [
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64("label").alias("label"),
        vector,
    ]
    anchors = rows.where(is_anchor).select(columns).distinct()
    rows = rows.select(columns)
    anchor_bytes = f"8 * size(vector) + {16 * positives * (negatives + 1)}"

    triplets = [spark.createDataFrame([], _RESULT_SCHEMA).limit(0)]
    for block in QueryBlocks(anchors, anchor_bytes, BLOCK_BYTES):
        search = _WindowSearch.for_positives(block.to_batches()[0], scale, positives)
        top_positives = search_top_k(
            rows, search, _WindowSearch.run, positives
        ).toArrow()
        slots, ranks, scores = (
            top_positives[name].to_numpy() for name in ("slot", "position", "score")
        )
        search = search.for_negatives(
            slots, ranks - 1, scores, window_percent, negatives
        )
        positive_pairs = {
            "slot": slots * positives + ranks - 1,
            "anchor_id": search.ids[slots],
            "positive_id": top_positives["id"],
            "positive_score": scores,
        }
        mined = search_top_k(rows, search, _WindowSearch.run, negatives)
        mined = mined.toDF("slot", "negative_id", "negative_score", "rank")
        mined = mined.join(spark.createDataFrame(pa.table(positive_pairs)), "slot")
        triplets.append(materialize(mined.drop("slot")))
    return union_all(triplets)


@dataclass(frozen=True)
class _WindowSearch:
    """Top-``k`` search within each score window of a block of anchors.

    ``floors`` and ``ceilings`` hold the window bounds, with one row per anchor. ``dimensions``
    orders components by descending magnitude across the anchors, so suffix norms decay quickly.
    """

    ids: np.ndarray
    labels: np.ndarray
    anchors: BandedVectors
    dimensions: np.ndarray
    scale: int
    same_label: bool
    floors: np.ndarray
    ceilings: np.ndarray
    k: int

    @classmethod
    def for_positives(
        cls, anchors: pa.RecordBatch, scale: int, k: int
    ) -> _WindowSearch:
        n_dims = pc.max(pc.list_value_length(anchors["vector"])).as_py()
        ids, labels, matrix = _quantize(anchors, scale, n_dims)
        dimensions = np.argsort(
            -np.square(matrix, dtype=float).sum(axis=0), kind="stable"
        )
        full_range = (
            np.full((len(ids), 1), bound) for bound in (MIN_SCORE, _MAX_SCORE)
        )
        vectors = BandedVectors.of(matrix[:, dimensions])
        return cls(ids, labels, vectors, dimensions, scale, True, *full_range, k)

    def for_negatives(
        self,
        anchors: np.ndarray,
        ranks: np.ndarray,
        scores: np.ndarray,
        window_percent: tuple[int, int],
        k: int,
    ) -> _WindowSearch:
        """Build the search below the positives' ``scores``. Missing positives get empty windows."""
        floors, ceilings = (
            np.full((len(self.ids), self.k), bound) for bound in (_MAX_SCORE, MIN_SCORE)
        )
        floors[anchors, ranks] = -_percent_of(-scores, window_percent[0])
        ceilings[anchors, ranks] = _percent_of(scores, window_percent[1])
        return replace(self, same_label=False, floors=floors, ceilings=ceilings, k=k)

    def run(self, batches: Iterator[pa.RecordBatch]) -> TopK:
        top_k = TopK(self.floors.size, self.k)
        active_anchors = np.flatnonzero((self.floors <= self.ceilings).any(axis=1))
        for batch in batches:
            for row_start in range(0, len(batch), _ROW_BATCH_SIZE):
                row_batch = batch.slice(row_start, _ROW_BATCH_SIZE)
                ids, labels, matrix = _quantize(
                    row_batch, self.scale, len(self.dimensions)
                )
                rows = BandedVectors.of(matrix[:, self.dimensions])
                for anchor_start in range(0, len(active_anchors), _ANCHOR_BATCH_SIZE):
                    anchors = active_anchors[
                        anchor_start : anchor_start + _ANCHOR_BATCH_SIZE
                    ]
                    self._fill(top_k, anchors, ids, labels, rows)
        return top_k

    def _fill(
        self,
        top_k: TopK,
        anchors: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        rows: BandedVectors,
    ) -> None:
        """Join at decreasing thresholds until no lower-scoring row can enter a window's top k."""
        max_norm = rows.norms.max(initial=0)
        max_scores = self.anchors.norms * max_norm
        upper_bounds = np.clip(self.ceilings.max(axis=1), -max_scores, max_scores)
        prev_thresholds = np.full(len(self.ids), _MAX_SCORE)
        for fraction in (*_THRESHOLD_SCHEDULE, None):
            thresholds = self._lowest_of_use(top_k, anchors)
            if fraction is not None:
                scheduled = np.maximum(
                    upper_bounds - fraction * max_scores, -max_scores
                )[anchors].astype(np.int64)
                has_capacity = (
                    self._needs(top_k, anchors) == self.floors[anchors]
                ).any(axis=1)
                thresholds = np.where(
                    has_capacity, np.maximum(thresholds, scheduled), thresholds
                )
            index = InvertedIndex(self.anchors[anchors], thresholds, max_norm)
            for anchor_idx, row_idx, scores in index.join(rows):
                anchor_idx = anchors[anchor_idx]
                eligible = (
                    self.labels[anchor_idx] == labels[row_idx]
                ) == self.same_label
                eligible &= (self.ids[anchor_idx] != ids[row_idx]) & (
                    scores < prev_thresholds[anchor_idx]
                )
                self._offer(
                    top_k,
                    anchor_idx[eligible],
                    scores[eligible],
                    ids[row_idx[eligible]],
                )
            prev_thresholds[anchors] = thresholds
            anchors = anchors[thresholds > self._lowest_of_use(top_k, anchors)]
            if not len(anchors):
                return

    def _needs(self, top_k: TopK, anchors: np.ndarray) -> np.ndarray:
        """Return the minimum score that can still enter each window's top k."""
        return np.maximum(
            top_k.thresholds.reshape(self.floors.shape)[anchors], self.floors[anchors]
        )

    def _lowest_of_use(self, top_k: TopK, anchors: np.ndarray) -> np.ndarray:
        min_scores = self._needs(top_k, anchors)
        return min_scores.min(
            axis=1, where=min_scores <= self.ceilings[anchors], initial=_MAX_SCORE
        )

    def _offer(
        self, top_k: TopK, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        floors = self.floors[anchors]
        scores_2d = scores[:, None]
        ceilings = self.ceilings[anchors]
        matches, windows = np.nonzero((floors <= scores_2d) & (scores_2d <= ceilings))
        top_k.offer(
            anchors[matches] * self.floors.shape[1] + windows,
            scores[matches],
            ids[matches],
        )


def _quantize(
    rows: pa.RecordBatch, scale: int, n_dims: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, labels and first ``n_dims`` quantized components of the valid rows."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    row_idx = np.repeat(np.arange(len(rows)), lengths)
    with np.errstate(over="ignore", invalid="ignore"):
        # Null components become NaN and fail the norm check like any other non-finite value.
        components = np.floor(
            scale * rows["vector"].flatten().to_numpy(zero_copy_only=False)
        )
        is_valid = np.bincount(row_idx, np.square(components), len(rows)) < _MAX_NORM**2
    dim_idx = np.arange(len(row_idx)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(rows), n_dims))
    matrix[np.arange(n_dims) < lengths[:, None]] = components[dim_idx < n_dims]
    ids, labels = (rows[name].to_numpy()[is_valid] for name in ("id", "label"))
    return ids, labels, matrix[is_valid].astype(np.int64)


def _percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """Return ``floor(scores * percent / 100)`` without intermediate overflow."""
    quotient, remainder = np.divmod(scores, 100)
    return percent * quotient + percent * remainder // 100
