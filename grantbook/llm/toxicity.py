"""Toxicity scoring of deobfuscated text.

Texts are first processed by :mod:`grantbook.llm.deobfuscation`. The classifier is a logistic
regression with non-negative weights. Its features are stems (whole words and word prefixes) that
are associated with documents labelled toxic. A text's score is the maximum over sliding windows
that cover all of it, so adding benign words cannot dilute toxic content.
"""

from __future__ import annotations

from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.llm.arrays import lengths_to_offsets, parent_indices, unpack_binary_array
from grantbook.llm.deobfuscation import (
    Restorer,
    restore_texts,
    train_restorer,
    split_decoding_units,
)
from grantbook.llm.frames import select_texts
from grantbook.llm.hashing import Memo
from grantbook.llm.tasks import map_chunks
from grantbook.plans.joins import build_agg_columns
from grantbook.plans.lineage import materialize, materialize_with_metrics, scratch_scope

_STEM_LENGTHS = (4, 5, 6, 7, 8)

# Sliding window stride, in words. Each window is two strides long.
_STEP_WORDS = 150

# Minimum log-likelihood ratio for selecting a stem. About 1 in 10,000 stems reaches it by chance.
_MIN_EVIDENCE = 7

_L2_PENALTY, _STEPS = 0.1, 1000


@scratch_scope()
def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Train the character model on all ``docs`` and fit the classifier on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and conflicting
    labels resolve to toxic. The classifier is trained on at most ``max_examples`` documents,
    sampled by a hash of their id. With no training examples it scores every text 0.
    """
    restorer = train_restorer(docs)
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("max(CAST(toxic AS int)) > 0 AS toxic")
    )
    labelled_df = doc_labels.where("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = F.broadcast(
        materialize(labelled_df.orderBy(F.xxhash64("doc_id")).limit(max_examples))
    )
    restored_df = restore_texts(
        select_texts(docs).join(sample_df, "doc_id", "left_semi"), restorer
    )
    examples = materialize(restored_df.join(sample_df, "doc_id"))

    stems = _select_toxic_stems(examples)
    doc_labels = (
        examples.select("doc_id", "toxic").distinct().toArrow().sort_by("doc_id")
    )
    stem_counts = _densest_windows(examples, stems).toArrow()
    stem_counts = stem_counts.sort_by([("doc_id", "ascending"), ("stem", "ascending")])
    rows = np.searchsorted(
        doc_labels["doc_id"].to_numpy(), stem_counts["doc_id"].to_numpy()
    )
    columns = pc.index_in(stem_counts["stem"], pa.array(stems, pa.string())).to_numpy()
    values = np.sqrt(stem_counts["count"].to_numpy())
    weights, bias = _fit(
        rows, columns, values, doc_labels["toxic"].to_numpy(), len(stems)
    )
    return ToxicityModel(
        restorer, {s: w for s, w in zip(stems, weights.tolist()) if w}, bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, including rows with duplicate or null ids.

    ``score`` is between 0 and 1 and depends only on the text. An empty text scores the same as any
    text without a toxic stem. Appending words never lowers the score. Each text is processed whole
    by a single task, which needs about 30 times the text's size in memory.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_chunks(
        select_texts(docs),
        lambda chunk: [chunk["doc_id"], broadcast_model.value.score(chunk["text"])],
        "doc_id long, score double",
    )


class ToxicityModel:
    """A text restorer and per-stem classifier ``weights``. Whole-word stems end in a space."""

    def __init__(self, restorer: Restorer, weights: dict[str, float], bias: float):
        self.restorer = restorer
        self.weights = weights
        self.bias = bias
        self._numbers = {stem: i for i, stem in enumerate(weights)}
        self._openings = {stem[: _STEM_LENGTHS[0]] for stem in weights}

    def score(self, texts: pa.Array) -> np.ndarray:
        units = split_decoding_units(texts)
        stem_ids, offsets = unpack_binary_array(
            units.mapped(self._memo).dictionary_decode(), np.uint32
        )
        unit_indices = parent_indices(offsets)
        rows = np.searchsorted(units.bounds, unit_indices, "right") - 1
        window_offsets = lengths_to_offsets(np.diff(units.bounds) // _STEP_WORDS + 2)
        window_ids = (
            window_offsets[rows] + (unit_indices - units.bounds[rows]) // _STEP_WORDS
        )
        pairs, counts = np.unique(
            np.stack([window_ids, window_ids + 1]) << 32 | stem_ids, return_counts=True
        )
        terms = np.array(list(self.weights.values()))[pairs & 0xFFFFFFFF] * np.sqrt(
            counts
        )
        margins = np.bincount(pairs >> 32, terms, window_offsets[-1])
        return _sigmoid(self.bias + np.maximum.reduceat(margins, window_offsets[:-1]))

    @cached_property
    def _memo(self) -> Memo:
        return Memo(lambda units: map(self._stems_in, units))

    def _stems_in(self, unit: bytes) -> bytes:
        stem_ids = array("I")
        for word in self.restorer.restore_unit(unit).split():
            if f"{word} "[: _STEM_LENGTHS[0]] in self._openings:
                stems = [
                    f"{word} ",
                    *(word[:n] for n in _STEM_LENGTHS if n <= len(word)),
                ]
                stem_ids.extend(
                    self._numbers[stem] for stem in stems if stem in self._numbers
                )
        return stem_ids.tobytes()


def _stems_sql(word: str) -> str:
    prefixes = (
        f"IF(length({word}) >= {n}, left({word}, {n}), NULL)" for n in _STEM_LENGTHS
    )
    return f"array(nullif({word}, '') || ' ', {', '.join(prefixes)})"


def _select_toxic_stems(examples: DataFrame) -> list[str]:
    """Return the stems that occur mostly in toxic documents and pass the significance threshold.

    A document counts once per distinct word containing the stem, which favours stems shared by a
    word family.
    """
    stem_counts, metrics = materialize_with_metrics(
        examples.selectExpr(
            "toxic", "explode(array_distinct(split(text, ' '))) AS word"
        )
        .selectExpr("toxic", f"explode({_stems_sql('word')}) AS stem")
        .where("stem IS NOT NULL")
        .groupBy("stem")
        .agg(*build_agg_columns(toxic="count_if(toxic)", other="count_if(NOT toxic)")),
        prior="coalesce(sum(toxic) / sum(toxic + other), 0)",
    )
    prior = f"{metrics['prior']!r}D"
    toxic_rate = "toxic / (toxic + other)"
    log_likelihood_ratio = f"""toxic * ln({toxic_rate} / {prior})
        + IF(other = 0, 0, other * ln((1 - {toxic_rate}) / (1 - {prior})))"""
    selected_df = stem_counts.where(
        f"toxic >= 2 * other AND {log_likelihood_ratio} >= {_MIN_EVIDENCE}"
    )
    return sorted(row.stem for row in selected_df.select("stem").collect())


def _densest_windows(examples: DataFrame, stems: list[str]) -> DataFrame:
    """Return ``(doc_id, stem, count)`` for each example's window with the most stem matches.

    Ties are broken by the earliest window.
    """
    step = f"position div {_STEP_WORDS}"
    return (
        examples.selectExpr(
            "doc_id", "posexplode(split(text, ' ')) AS (position, word)"
        )
        .selectExpr("doc_id", "position", f"explode({_stems_sql('word')}) AS stem")
        .where(F.col("stem").isin(stems))
        .selectExpr("doc_id", "stem", f"explode(array({step}, {step} + 1)) AS step")
        .groupBy("doc_id", "step", "stem")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY doc_id, step) AS hits")
        .selectExpr(
            "*", "rank() OVER (PARTITION BY doc_id ORDER BY hits DESC, step) AS rank"
        )
        .where("rank = 1")
        .select("doc_id", "stem", "count")
    )


def _fit(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to a sparse COO matrix using accelerated projected gradient descent."""
    n = len(labels)
    if not n:
        return np.zeros(num_features), -np.inf
    # Model the bias as an extra column of ones that is neither regularized nor constrained.
    rows = np.append(rows, np.arange(n))
    columns = np.append(columns, np.full(n, num_features))
    values = np.append(values, np.ones(n))
    is_stem = np.arange(num_features + 1) < num_features
    # Row sums of the Gram matrix bound the curvature, giving a safe step size for each column.
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows]) / 4 + _L2_PENALTY
    )
    weights = lookahead = np.zeros(num_features + 1)
    for step in range(_STEPS):
        errors = _sigmoid(np.bincount(rows, values * lookahead[columns])) - labels
        gradient = np.bincount(columns, values * errors[rows])
        updated = lookahead - (gradient + is_stem * _L2_PENALTY * lookahead) / curvature
        updated[is_stem & (updated < 0)] = 0
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:-1], float(weights[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
