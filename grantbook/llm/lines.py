"""Remove boilerplate lines repeated across documents, such as menus and licence notices.

A pair of Bloom filters identifies candidate duplicate lines. Only the candidates are shuffled, with
their actual text, to compute exact document counts and choose the document that retains each line.
A false positive costs one extra shuffled line and never changes the result.
"""

from __future__ import annotations

from functools import partial
from typing import Any, Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.llm.arrays import parent_indices
from grantbook.llm.bloom import seen_twice
from grantbook.llm.frames import broadcast_if_small, let, positions, select_texts
from grantbook.llm.hashing import hash_strings
from grantbook.llm.tasks import Columns, map_chunks
from grantbook.plans.joins import build_agg_columns, lookup
from grantbook.plans.lineage import materialize, materialize_and_clean_up

_N_LINES = r"1L + octet_length(text) - octet_length(replace(text, '\n'))"
_KEEP_AGGREGATES = {"smallest": "min(doc_id)", "largest": "max(doc_id)"}


def drop_repeated_lines(docs: DataFrame, **options: Any) -> DataFrame:
    """Drop repeated lines and return ``(doc_id, text, n_lines, n_dropped)`` for every row.

    ``options`` are passed to :func:`find_lines_to_drop`. ``n_lines`` is the original line count; an
    empty text counts as one line. Each text, however long, is split and rejoined in a single task.
    """
    return _with_remaining_text(
        select_texts(docs), find_lines_to_drop(docs, **options)
    ).selectExpr(
        "doc_id",
        "coalesce(remainder, text) AS text",
        f"{_N_LINES} AS n_lines",
        "IF(lines IS NULL, 0L, size(lines)) AS n_dropped",
    )


def without_repeated_lines(docs: DataFrame, **options: Any) -> DataFrame:
    """Return ``docs`` with repeated lines removed from ``text``, keeping all rows and columns."""
    # Pack the input into a struct so its column names cannot collide with the intermediate ones.
    rows = _with_remaining_text(
        select_texts(docs, F.struct("*").alias("row")),
        find_lines_to_drop(docs, **options),
    )
    updated_row = F.col("row").withField("text", F.coalesce("remainder", "row.text"))
    return rows.select(updated_row.alias("row")).select("row.*")


def find_lines_to_drop(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    keep: Literal["smallest", "largest"] = "smallest",
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return ``(doc_id, version, lines)`` with the line numbers to drop from each affected row.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least
    ``min_chars`` characters that appears in at least ``min_docs`` documents is retained only in
    the document with the smallest or largest id, depending on ``keep``.

    Rows that share a ``doc_id`` count as one document. Rows with a null ``doc_id`` are neither
    counted nor modified. The broadcast Bloom filter uses about four bytes per repeated key. If
    that exceeds ``max_filter_bytes``, more lines are shuffled.
    """
    texts = select_texts(docs).where("doc_id IS NOT NULL")
    find_candidates = partial(suspected_repeats, texts, min_chars, max_filter_bytes)
    lines_to_drop = materialize_and_clean_up(
        lambda: _confirm_lines_to_drop(
            materialize(find_candidates()), min_docs, _KEEP_AGGREGATES[keep]
        )
    )
    return broadcast_if_small(lines_to_drop, "80 + 4 * size(lines)")


def _confirm_lines_to_drop(
    candidates: DataFrame, min_docs: int, keep_expr: str
) -> DataFrame:
    repeated_keys = (
        candidates.groupBy("key")
        .agg(*build_agg_columns(holders="count(DISTINCT doc_id)", keeper=keep_expr))
        .where(F.col("holders") >= min_docs)
    )
    return (
        lookup(candidates, repeated_keys, "key", "inner")
        .where("doc_id != keeper")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line").alias("lines"))
    )


def suspected_repeats(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return ``(doc_id, version, line, key)`` for lines with a repeated key, plus false positives.

    ``version`` is a hash of the text that distinguishes rows with the same id.
    """
    n_lines = texts.selectExpr(f"coalesce(sum({_N_LINES}), 0)").first()[0]
    bloom_filter = seen_twice(
        texts,
        lambda chunk: hash_strings(_extract_long_lines(chunk, min_chars).keys),
        n_lines,
        max_filter_bytes,
    )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def select_candidates(chunk: pa.RecordBatch) -> Columns:
        rows, line_numbers, keys = _extract_long_lines(chunk["text"], min_chars)
        is_candidate = broadcast_filter.value.may_hold(hash_strings(keys))
        row_keys = chunk.select(["doc_id", "version"]).take(rows[is_candidate])
        return [
            *row_keys.columns,
            line_numbers[is_candidate],
            keys.filter(is_candidate),
        ]

    versioned = texts.withColumn("version", F.xxhash64("text"))
    return map_chunks(
        versioned, select_candidates, "doc_id long, version long, line int, key string"
    )


class _Lines(NamedTuple):
    rows: np.ndarray
    numbers: np.ndarray
    keys: pa.Array


def _extract_long_lines(texts: pa.Array, min_chars: int) -> _Lines:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    long_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    offsets = lines.offsets.to_numpy()
    rows = parent_indices(offsets)[long_indices]
    return _Lines(rows, long_indices - offsets[rows], keys.take(long_indices))


def _with_remaining_text(texts: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Add the dropped ``lines`` and the text's ``remainder``. Both are null for unchanged rows."""
    remaining_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            F.array_except(positions(F.size(lines)), "lines"), lambda i: lines[i]
        ),
    )
    return (
        texts.withColumn("version", F.xxhash64("text"))
        .join(lines_to_drop, ["doc_id", "version"], "left")
        .withColumn(
            "remainder",
            F.when(F.col("lines").isNotNull(), F.array_join(remaining_lines, "\n")),
        )
    )
