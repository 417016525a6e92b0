"""Deduplicate substrings against earlier documents using difference-cover anchors.

A difference cover modulo a *period* is a set of residues whose differences yield every residue.
Regardless of the shift between two copies of a window, both reach a cover position at the same
offset within one period. An *anchor* is a word n-gram starting at such a position, short enough to
fit in the rest of the window. Only anchors are hashed across the whole corpus: 5 in 21 positions.

1. Link each anchor to an earlier identical anchor, if one exists.
2. Merge links that are one period apart on both sides, and therefore overlap, into a single match.
3. At both ends of each match, in both the copy and the source, extend the anchor to every window
   containing it. Matching those windows by hash finds the exact match boundary, as well as any
   longer match with a third document that shares the anchor.

There are no false negatives, because a copied window shares an anchor with its first occurrence. If
the copy's anchor is inside a match, the match covers the window. If it is at an endpoint, it is
extended, as is the anchor of the first occurrence or of an earlier one with the same context.

Each occurrence has one link, so pairs are never enumerated. Tasks link duplicates locally before
the shuffle, so even a passage found in a third of the corpus is shuffled once per batch of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.llm.arrays import (
    pack_binary_array,
    lengths_to_offsets,
    coverage_mask,
    flatten,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from grantbook.llm.frames import passing_shuffles, select_texts
from grantbook.llm.hashing import hash_windows_at
from grantbook.llm.tasks import Columns, iter_chunks, map_batches, map_chunks
from grantbook.llm.words import Words
from grantbook.plans.joins import build_agg_columns
from grantbook.plans.lineage import materialize, materialize_and_clean_up

# Perfect difference sets (Singer, 1938), keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Approximate number of hashed n-grams that a task buffers before linking them locally.
_WINDOW_BATCH_SIZE = 1 << 20

# ``version`` is a hash of the text that distinguishes rows with the same id.
_ROW_KEY = ["doc_id", "version"]
_POSITION_KEY = [*_ROW_KEY, "position"]
_LINK_SCHEMA = """key long, doc_id long, version long, position int,
    source_id long, source_version long, source_position int"""
_RESULT_SCHEMA = """doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start long, end long>>"""

# Selects the n-grams to hash, as word offsets into the concatenated texts of a chunk.
_StartSelector = Callable[[pa.RecordBatch, Words], np.ndarray]


@dataclass(frozen=True)
class DifferenceCover:
    """The sparsest cover for a ``window`` that leaves no gap between anchors one period apart."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period for period in DIFFERENCE_COVERS if 2 * period <= self.window + 1
        )

    @property
    def anchor(self) -> int:
        """The length of an anchor, in words."""
        return self.window - self.period + 1

    def anchors(self, chunk: pa.RecordBatch, words: Words) -> np.ndarray:
        """Return anchor start positions, skipping texts shorter than a window."""
        lengths = np.diff(words.bounds)
        n_starts = np.where(lengths >= self.window, lengths - self.anchor + 1, 0)
        starts_by_residue = (
            concat_ranges(
                words.bounds[:-1] + residue,
                -((residue - n_starts) // self.period),
                self.period,
            )
            for residue in DIFFERENCE_COVERS[self.period]
        )
        return np.sort(np.concatenate(list(starts_by_residue)))

    def windows_around(self, chunk: pa.RecordBatch, words: Words) -> np.ndarray:
        """Return the start positions of windows containing an anchor from the ``ends`` column."""
        rows = parent_indices(chunk["ends"].offsets.to_numpy())
        anchors = words.bounds[rows] + chunk["ends"].flatten().to_numpy()
        min_starts = np.maximum(anchors - self.period + 1, words.bounds[rows])
        max_starts = np.minimum(anchors, words.bounds[rows + 1] - self.window)
        return np.flatnonzero(
            coverage_mask(min_starts, max_starts + 1, len(words.starts))
        )


def drop_copied_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every substring of ``min_words`` words that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Matches
    are computed on the original input, and repeats within a single document are kept. For each row,
    returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed``
    ranges of word positions.

    Null text is treated as empty. Rows that share an id each get their own result and are not
    deduplicated against each other. Rows with a null ``doc_id`` are excluded from matching and keep
    all their words. Each text is loaded whole by one task, using about 30 times its size in memory.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    cover = DifferenceCover(min_words)
    texts_df = select_texts(docs).withColumn("version", F.xxhash64("text"))
    with passing_shuffles(docs.sparkSession):
        matches_df = materialize_and_clean_up(
            lambda: _find_matches(texts_df.where("doc_id IS NOT NULL"), cover)
        )
        spans_df = materialize_and_clean_up(
            lambda: _find_copied_spans(texts_df, matches_df, cover)
        )
    return map_chunks(
        texts_df.join(spans_df, _ROW_KEY, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _find_matches(texts_df: DataFrame, cover: DifferenceCover) -> DataFrame:
    """Find runs of linked anchors from ``first`` to ``last``, offset by ``shift`` in the source."""
    alignment_cols = [*_ROW_KEY, "source_id", "source_version", "shift"]
    window_spec = f"PARTITION BY {', '.join(alignment_cols)}, residue ORDER BY position"
    return (
        _build_links(texts_df, cover.anchors, cover.anchor)
        .selectExpr("*", "source_position - position AS shift")
        .selectExpr("*", f"position % {cover.period} AS residue")
        .selectExpr(
            "*",
            f"position div {cover.period} - dense_rank() OVER ({window_spec}) AS run",
        )
        .groupBy(*alignment_cols, "residue", "run")
        .agg(*build_agg_columns(first="min(position)", last="max(position)"))
        .drop("residue", "run")
    )


def _find_copied_spans(
    texts_df: DataFrame, matches_df: DataFrame, cover: DifferenceCover
) -> DataFrame:
    """Return each row's ``spans``, the word ranges that together cover all of its copied text."""
    endpoints_expr = """stack(2, doc_id, version, array(first, last),
        source_id, source_version, array(first + shift, last + shift)) AS (doc_id, version, ends)"""
    endpoints_df = (
        matches_df.selectExpr(endpoints_expr)
        .select(*_ROW_KEY, F.explode("ends").alias("position"))
        .groupBy(*_ROW_KEY)
        .agg(F.collect_set("position").alias("ends"))
    )
    window_links_df = _build_links(
        texts_df.join(endpoints_df, _ROW_KEY), cover.windows_around, cover.window
    )
    extensions_df = window_links_df.where("source_id < doc_id").selectExpr(
        *_ROW_KEY, "position AS start", f"position + {cover.window} AS end"
    )
    core_spans_df = matches_df.where("source_id < doc_id AND first < last").selectExpr(
        *_ROW_KEY, "first AS start", f"last + {cover.anchor} AS end"
    )
    spans_col = F.collect_list(F.struct("start", "end")).alias("spans")
    return core_spans_df.union(extensions_df).groupBy(*_ROW_KEY).agg(spans_col)


def _build_links(texts_df: DataFrame, starts: _StartSelector, width: int) -> DataFrame:
    """Link each selected n-gram of ``width`` words to an earlier occurrence, if one exists.

    The source has a lower ``doc_id`` whenever possible. Task-local links depend on how rows are
    batched, so they are materialized before any downstream use.
    """
    ngrams_df = materialize(
        map_batches(texts_df, partial(_link_partition, starts, width), _LINK_SCHEMA)
    )
    position_expr = f"struct({', '.join(_POSITION_KEY)})"
    window_spec = (
        f"PARTITION BY key ORDER BY {', '.join(_POSITION_KEY)} ROWS UNBOUNDED PRECEDING"
    )
    global_links_df = (
        ngrams_df.where("source_id IS NULL")
        .selectExpr(
            *_POSITION_KEY,
            f"{position_expr} AS via",
            f"first({position_expr}) OVER ({window_spec}) AS source",
        )
        .where("source != via")
    )
    # Repeats within a document skipped that shuffle, so resolve them via their first occurrence.
    via_expr = (
        "struct(doc_id, source_version AS version, source_position AS position) AS via"
    )
    repeats_df = ngrams_df.where("source_id = doc_id").selectExpr(
        *_POSITION_KEY, via_expr, "NULL AS source"
    )
    source_expr = "coalesce(first(source, true) OVER (PARTITION BY via), via) AS source"
    resolved_df = (
        global_links_df.union(repeats_df)
        .selectExpr(*_POSITION_KEY, source_expr)
        .select(*_POSITION_KEY, "source.*")
    )
    return ngrams_df.where("source_id < doc_id").drop("key").union(resolved_df)


def _link_partition(
    starts: _StartSelector, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer = []
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        positions = starts(chunk, words)
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        keys = hash_windows_at(words.hashes(), positions, width).view(np.int64)
        row_keys = (chunk[name].to_numpy()[rows] for name in _ROW_KEY)
        buffer.append(np.stack([keys, *row_keys, positions - words.bounds[rows]]))
        if sum(ngrams.shape[1] for ngrams in buffer) >= _WINDOW_BATCH_SIZE:
            yield _link_to_first_occurrence(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _link_to_first_occurrence(np.hstack(buffer))


def _link_to_first_occurrence(ngrams: np.ndarray) -> Columns:
    """Append source columns that point each duplicate n-gram to its key's first occurrence."""
    keys = ngrams[0]
    key_order = np.argsort(keys)
    is_first = run_start_mask(keys[key_order])
    duplicate_indices = key_order[~(is_first & np.roll(is_first, -1))]
    duplicate_indices = duplicate_indices[np.lexsort(ngrams[::-1, duplicate_indices])]
    is_first = run_start_mask(keys[duplicate_indices])
    sources = np.arange(len(keys))
    sources[duplicate_indices] = duplicate_indices[is_first][np.cumsum(is_first) - 1]
    is_unlinked = sources == np.arange(len(keys))
    return [
        *ngrams,
        *(pa.array(values[sources], mask=is_unlinked) for values in ngrams[1:]),
    ]


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"])
    doc_starts = words.bounds[parent_indices(chunk["spans"].offsets.to_numpy())]
    starts, ends = (
        doc_starts + field.to_numpy() for field in chunk["spans"].flatten().flatten()
    )
    removed = np.flatnonzero(coverage_mask(starts, ends, len(words.starts)))

    rows = np.searchsorted(words.bounds, removed, "right") - 1
    is_start = run_start_mask(removed - np.arange(len(removed))) | run_start_mask(rows)
    first_words, last_words, doc_starts = (
        removed[is_start],
        removed[np.roll(is_start, -1)],
        words.bounds[rows[is_start]],
    )
    span_offsets = np.searchsorted(first_words, words.bounds)
    removed_spans = pa.StructArray.from_arrays(
        [first_words - doc_starts, last_words + 1 - doc_starts], ["start", "end"]
    )

    text_bytes, text_offsets = flatten(chunk["text"])
    byte_lengths = words.ends[last_words] - words.starts[first_words]
    remaining_bytes = np.delete(
        text_bytes, concat_ranges(words.starts[first_words], byte_lengths)
    )
    texts = pack_binary_array(
        remaining_bytes, text_offsets - lengths_to_offsets(byte_lengths)[span_offsets]
    )
    n_removed = np.bincount(rows, minlength=len(chunk))
    return [
        chunk["doc_id"],
        texts,
        np.diff(words.bounds),
        n_removed,
        to_list_array(removed_spans, span_offsets),
    ]
