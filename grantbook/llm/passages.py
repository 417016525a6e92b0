"""Remove long repeated passages using a sparse suffix array.

Suffixes are sampled at minimiser positions only (:mod:`grantbook.llm.suffixes`). Those with a
unique prefix (``head``) cannot match and are dropped. Spark sorts the rest, and tasks compare
adjacent suffixes and extend matches in both directions. Each suffix carries a few words of context,
which avoids a self-join on the texts. Overlapping matches merge into passages of any length.

The array is sorted in buckets of suffixes that share a prefix. Skewed buckets are salted into
slices. Each slice's distinct suffixes are also re-bucketed by longer prefixes, so they are compared
with duplicates from other slices. No task processes a whole skewed bucket, and no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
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
from grantbook.llm.frames import broadcast_if_small, passing_shuffles, select_texts
from grantbook.llm.suffixes import Anchors, SuffixSampling
from grantbook.llm.tasks import Columns, iter_chunks, map_batches, map_chunks
from grantbook.llm.words import Words
from grantbook.plans.joins import lookup, union_all
from grantbook.plans.lineage import counted, materialize, materialize_and_clean_up

# ``version`` is a hash of the text that distinguishes rows with the same id.
_ROW_KEY = ["doc_id", "version"]
_POSITION_SCHEMA = "doc_id long, version int, position int"
_SUFFIX_SCHEMA = f"{_POSITION_SCHEMA}, head long, before binary, after binary"
_SPAN_SCHEMA = "doc_id long, version int, start int, end int, is_copy boolean"
_RESULT_SCHEMA = """doc_id long, text string, n_words long, n_repeated_words long, n_removed_words long,
    removed array<struct<start long, end long>>"""

# Number of ranges a skewed suffix's windows are split into each time its prefix is extended.
_FAN_OUT = 6


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, bucket_size: int = 1000
) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by position in the text. Words are split on ASCII
    whitespace and compared by hash. For every row, returns ``doc_id``, the remaining ``text``,
    ``n_words``, ``n_repeated_words`` (including first occurrences), ``n_removed_words`` and the
    ``removed`` ranges of word positions. Identical rows count as one, but each gets an output row.
    Rows with a null ``doc_id`` are excluded from matching and left unchanged. Each text, however
    long, is processed by a single task, which needs about 30 times the text's size in memory.

    ``bucket_size`` roughly caps how many suffixes are compared together. It never affects results.
    """
    if min_words < 1 or bucket_size < 2:
        raise ValueError("min_words must be positive, and bucket_size at least 2")
    sampling = SuffixSampling(min_words)
    texts = select_texts(docs).withColumn("version", F.hash("text"))
    with passing_shuffles(docs.sparkSession):
        shared_anchors = materialize_and_clean_up(
            lambda: _find_shared_anchors(texts, sampling)
        )
        suffixes = map_batches(
            texts.join(shared_anchors, _ROW_KEY),
            partial(_extract_suffixes, sampling),
            _SUFFIX_SCHEMA,
        )
        spans = materialize_and_clean_up(
            lambda: _find_repeated_spans(suffixes, sampling, bucket_size)
        )
    return map_chunks(
        texts.join(spans, _ROW_KEY, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _find_shared_anchors(texts: DataFrame, sampling: SuffixSampling) -> DataFrame:
    """Return, per row, the ``positions`` of suffixes whose prefix occurs more than once."""

    def extract_anchors(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(chunk["text"])
        anchors = sampling.anchors(words, words.hashes())
        return [
            *_position_columns(chunk, words, anchors.rows, anchors.positions),
            anchors.heads,
        ]

    texts_with_id = texts.where("doc_id IS NOT NULL")
    anchors = materialize(
        map_chunks(texts_with_id, extract_anchors, f"{_POSITION_SCHEMA}, head long")
    )
    repeated_heads = anchors.groupBy("head").count().where("count > 1")
    positions = F.collect_list("position").alias("positions")
    return (
        lookup(anchors, repeated_heads, "head", "inner")
        .groupBy(*_ROW_KEY)
        .agg(positions)
    )


def _extract_suffixes(
    sampling: SuffixSampling, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the suffixes at each text's ``positions``, with their surrounding context."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        hashes = words.hashes()
        anchors = _select_anchors(
            sampling.anchors(words, hashes), words, chunk["positions"]
        )
        position_cols = _position_columns(chunk, words, anchors.rows, anchors.positions)
        yield [*position_cols, anchors.heads, *sampling.contexts(anchors, hashes)]


def _find_repeated_spans(
    suffixes: DataFrame, sampling: SuffixSampling, bucket_size: int
) -> DataFrame:
    entries = union_all(_in_buckets(suffixes, sampling.reach, bucket_size))
    suffix_array = entries.repartition("head").sortWithinPartitions("head", "after")
    spans = map_batches(
        suffix_array, partial(_compare_neighbours, sampling), _SPAN_SCHEMA
    )
    return spans.groupBy(*_ROW_KEY).agg(
        F.expr("collect_list(struct(start, end, is_copy)) AS spans")
    )


def _in_buckets(
    suffixes: DataFrame, reach: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield suffix array entries for successively longer prefixes, with ``head`` as the bucket key.

    Once a prefix spans a whole window, each slice forwards a single suffix, so the loop terminates.
    """
    position_cols = "doc_id, version, position"
    width = reach + 1
    while True:
        suffixes = materialize(suffixes)
        slice_counts = suffixes.groupBy("head").agg(
            F.expr(f"ceil(count(*) / {bucket_size}) AS slices")
        )
        skewed_heads, n_skewed = counted(slice_counts.where("slices > 1"))
        salted = suffixes.join(
            broadcast_if_small(skewed_heads, "32"), "head", "left"
        ).selectExpr("*", f"pmod(xxhash64({position_cols}), slices) AS slice")
        yield salted.selectExpr(
            *_ROW_KEY, "position", "xxhash64(head, slice) head", "before", "after"
        )
        if not n_skewed:
            return
        first_occurrences = (
            salted.where("slices > 1")
            .groupBy("head", "slice", "before", "after")
            .agg(F.expr(f"min(struct({position_cols})) AS place"))
            .select("place.*", "head", "before", "after")
        )
        width = -(-width // _FAN_OUT)
        suffixes = _with_longer_heads(first_occurrences, reach, width)


def _with_longer_heads(suffixes: DataFrame, reach: int, width: int) -> DataFrame:
    """Extend prefixes by splitting each suffix's windows into ranges of ``width`` start offsets.

    Equal windows start at the same offset before the anchor. Those starting ``near`` to ``far``
    words before it all contain ``near`` words of ``before`` and ``reach - far`` words of ``after``,
    so these words are hashed into ``head``.
    """

    def prefix_expr(n_words: str, context: str) -> str:
        return f"substring({context}, 1, int(8 * ({n_words})))"

    min_offset = f"{reach} - length(after) div 8"
    max_offset = "length(before) div 8"
    range_starts = (
        f"sequence(({min_offset}) div {width} * {width}, {max_offset}, {width})"
    )
    return (
        suffixes.selectExpr("*", f"explode({range_starts}) AS near")
        .selectExpr("*", f"least(near + {width - 1}, {reach}) AS far")
        .selectExpr(
            *_ROW_KEY,
            "position",
            f"xxhash64(head, near, {prefix_expr('near', 'before')}, {prefix_expr(f'{reach} - far', 'after')})",
            prefix_expr("far", "before"),
            prefix_expr(f"{reach} - near", "after"),
        )
        .toDF(*suffixes.columns)
    )


def _compare_neighbours(
    sampling: SuffixSampling, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for suffixes in _rebatch_by_head(batches):
        doc_ids, versions, positions, heads = (
            c.to_numpy() for c in suffixes.columns[:4]
        )
        order = np.lexsort((positions, versions, doc_ids))
        is_run_start = [
            run_start_mask(values[order]) for values in (doc_ids, versions, positions)
        ]
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(np.any(is_run_start, axis=0))
        matches = sampling.repeats(heads, suffixes["before"], suffixes["after"], ranks)
        for is_copy, rows, starts, ends in matches:
            span = [
                positions[rows] + starts,
                positions[rows] + ends,
                np.full(len(rows), is_copy),
            ]
            yield [doc_ids[rows], versions[rows], *span]


def _rebatch_by_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``head`` so that rows with the same head stay in one batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        heads = rows["head"].to_numpy()
        if last_group_start := heads.searchsorted(heads[-1]):
            yield rows.slice(0, last_group_start)
        pending = [rows.slice(last_group_start)]
    yield from pending


def _select_anchors(anchors: Anchors, words: Words, positions: pa.ListArray) -> Anchors:
    """Filter ``anchors`` to those at the ``positions`` listed for their text."""
    doc_offsets = words.bounds[parent_indices(positions.offsets.to_numpy())]
    is_selected = np.zeros(len(words.starts), bool)
    is_selected[doc_offsets + positions.flatten().to_numpy()] = True
    return anchors.where(is_selected[anchors.positions])


def _position_columns(
    chunk: pa.RecordBatch, words: Words, rows: np.ndarray, positions: np.ndarray
) -> Columns:
    return [*chunk.select(_ROW_KEY).take(rows).columns, positions - words.bounds[rows]]


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"])
    doc_offsets = words.bounds[parent_indices(chunk["spans"].offsets.to_numpy())]
    starts, ends, is_copy = (
        c.to_numpy(False) for c in chunk["spans"].flatten().flatten()
    )
    starts = doc_offsets + starts
    ends = doc_offsets + ends
    is_repeated = coverage_mask(starts, ends, len(words.starts))
    is_removed = coverage_mask(starts[is_copy], ends[is_copy], len(words.starts))

    continues_span = np.append(False, is_removed & np.append(is_removed[1:], False))
    continues_span[words.bounds] = False
    first_words, last_words = (
        np.flatnonzero(is_removed & ~mask)
        for mask in (continues_span[:-1], continues_span[1:])
    )
    span_offsets = np.searchsorted(first_words, words.bounds)
    doc_offsets = words.bounds[parent_indices(span_offsets)]
    passages = pa.StructArray.from_arrays(
        [first_words - doc_offsets, last_words + 1 - doc_offsets], ["start", "end"]
    )

    text_bytes, text_offsets = flatten(chunk["text"])
    byte_lengths = words.ends[last_words] - words.starts[first_words]
    remaining = np.delete(
        text_bytes, concat_ranges(words.starts[first_words], byte_lengths)
    )
    texts = pack_binary_array(
        remaining, text_offsets - lengths_to_offsets(byte_lengths)[span_offsets]
    )
    counts = [
        np.diff(lengths_to_offsets(mask)[words.bounds])
        for mask in (is_repeated, is_removed)
    ]
    return [
        chunk["doc_id"],
        texts,
        np.diff(words.bounds),
        *counts,
        to_list_array(passages, span_offsets),
    ]
