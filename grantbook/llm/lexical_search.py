"""Exact BM25 top-k search with hashed max-sketches (based on Bruch et al., 2023).

A term's *impact* in a document is its BM25 score before IDF weighting. Each term hashes to two
coordinates of the document's sketch, and each coordinate stores the maximum impact hashed to it.
The smaller of a term's two values is never below its impact, so the sketches give an upper bound on
every document's score without reading any term list. Documents are rescored exactly in descending
order of that bound, until it falls below the k-th best score.

The index is a table with one row per document. It is never shuffled: queries are broadcast in
blocks, so neither a common term nor a large group of duplicates causes task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.llm.arrays import (
    pack_binary_array,
    lengths_to_offsets,
    flatten,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_by_size,
    unpack_binary_array,
)
from grantbook.llm.frames import select_texts
from grantbook.llm.ranking import TopK, QueryBlocks, search_top_k, scan_with_broadcast
from grantbook.llm.tasks import Columns, iter_chunks, map_chunks
from grantbook.llm.words import Words, is_ascii_letter
from grantbook.plans.joins import union_all
from grantbook.plans.lineage import materialize

# Bytes of query text processed per scan of the index.
BLOCK_BYTES = 4 << 20

# Impacts are below one million. Sketches quantize them to one byte, rounding up to this step.
_QUANTIZATION_STEP = math.ceil(1_000_000 / 255)
_COORDINATES_PER_TERM = 4
_MIN_WIDTH = 64

# These cap a task's array sizes, regardless of the number and length of the queries.
_QUERY_BATCH_SIZE = 256
_TERM_BATCH_SIZE = 2048
_LOOKUP_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class SearchIndex:
    """A BM25 index with one row per document that has a term. ``documents`` is the row count.

    ``entries`` has ``doc_id`` and three packed arrays: the sorted 64-bit hashes of the distinct
    ``terms``, their ``impacts`` and the ``sketch``. It can be saved and read like any table.
    """

    entries: DataFrame
    documents: int


@dataclass(frozen=True)
class TermVectors:
    """Sparse term vectors in compressed sparse row (CSR) layout.

    The sorted distinct ``terms`` of text i and their ``values`` start at offset ``bounds[i]``.
    """

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(cls, texts: pa.Array) -> TermVectors:
        words = Words.of(pc.ascii_lower(texts), _is_separator)
        hashes = words.hashes()
        for start, end in pairwise(words.bounds.tolist()):
            hashes[start:end].sort()
        run_starts = np.flatnonzero(
            run_start_mask(hashes) | run_start_mask(parent_indices(words.bounds))
        )
        counts = np.diff(run_starts, append=len(hashes))
        return cls(
            hashes[run_starts], counts, np.searchsorted(run_starts, words.bounds)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def look_up(self, texts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return the value for each (text, term) pair, or 0 if the term is absent.

        Uses a vectorized binary search. The texts must be non-empty.
        """
        positions = self.bounds[texts]
        sizes = np.diff(self.bounds)[texts]
        for _ in range(int(sizes.max(initial=1) - 1).bit_length()):
            half = sizes >> 1
            positions += half * (self.terms[positions + half] <= terms)
            sizes -= half
        return np.where(self.terms[positions] == terms, self.values[positions], 0)


def build_index(
    docs: DataFrame, k1_tenths: int = 8, b_percent: int = 75
) -> SearchIndex:
    """Build a full-text BM25 index with the given k1 and b, using integers so that ties are exact.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. They are
    compared by 64-bit hash. Texts without terms (including null and empty ones) and rows with a
    null ``doc_id`` are excluded. Duplicate rows count as separate documents. A long text is loaded
    in full by a single task, which needs about 30 times the text's size in memory, and gets a
    proportionally larger sketch.
    """
    texts = select_texts(docs).where("doc_id IS NOT NULL")
    chunk_counts = map_chunks(
        texts.select("text"), _corpus_size, "documents long, terms long"
    )
    n_docs, n_terms = (total or 0 for total in chunk_counts.groupBy().sum().first())

    def index_chunk(chunk: pa.RecordBatch) -> Columns:
        term_freqs = TermVectors.count(chunk["text"])
        lengths = np.diff(
            lengths_to_offsets(term_freqs.values)[term_freqs.bounds]
        ).tolist()
        scaled_lengths = np.array(
            [n and b_percent * n * n_docs // n_terms for n in lengths], np.int64
        )
        length_norms = k1_tenths * (
            100 - b_percent + scaled_lengths[parent_indices(term_freqs.bounds)]
        )
        impacts = (
            10**9 * term_freqs.values // (1000 * term_freqs.values + length_norms)
        ).astype(np.int32)
        packed = [
            pack_binary_array(values, term_freqs.bounds)
            for values in (term_freqs.terms, impacts)
        ]
        sketches = pack_binary_array(
            *build_sketches(replace(term_freqs, values=impacts))
        )
        has_terms = pa.array(np.diff(term_freqs.bounds) > 0)
        return [
            column.filter(has_terms) for column in (chunk["doc_id"], *packed, sketches)
        ]

    schema = "doc_id long, terms binary, impacts binary, sketch binary"
    return SearchIndex(materialize(map_chunks(texts, index_chunk, schema)), n_docs)


def search(
    index: SearchIndex, queries: DataFrame, k: int = 10, key: str = "item_id"
) -> DataFrame:
    """Return the top ``k`` documents for each query's ``text`` as ``(key, rank, doc_id, score)``.

    A score is the sum of weight times impact over the query's terms, including repeats. The weight
    is 1000 times the BM25 inverse document frequency, rounded down. Only positive scores are
    ranked, so a null or empty query returns no rows. Ties are broken by ascending ``doc_id``.
    Queries are deduplicated. Different texts with the same ``key``, even a null one, are ranked
    separately.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    distinct_queries = queries.select(F.col(key).alias("_key"), text).distinct()
    blocks = QueryBlocks(distinct_queries, "octet_length(text) + 64", BLOCK_BYTES)
    results = [
        spark.createDataFrame(
            [], "query long, id long, score long, position int"
        ).limit(0)
    ]
    for block in blocks:
        weighted_queries = _weight_queries(
            index, TermVectors.count(block["text"].chunk(0))
        )
        top_k = search_top_k(
            index.entries, weighted_queries, partial(_search_task, k), k
        )
        slots = pa.table({"slot": np.arange(len(block)), "query": block["query"]})
        results.append(
            materialize(top_k.join(spark.createDataFrame(slots), "slot").drop("slot"))
        )
    return (
        union_all(results)
        .join(blocks.rows.select("query", "_key"), "query")
        .select("_key", "position", "id", "score")
        .toDF(key, "rank", "doc_id", "score")
    )


def build_sketches(impacts: TermVectors) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sketches and their offsets. Each sketch's width is a power of two."""
    min_widths = np.maximum(_COORDINATES_PER_TERM * np.diff(impacts.bounds), _MIN_WIDTH)
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    bounds = lengths_to_offsets(widths)
    doc_indices = parent_indices(impacts.bounds)
    sketches = np.zeros(bounds[-1], np.uint8)
    levels = (-(-impacts.values // _QUANTIZATION_STEP)).astype(np.uint8)
    for coordinates in _coordinates(impacts.terms, widths[doc_indices]):
        np.maximum.at(sketches, bounds[doc_indices] + coordinates, levels)
    return sketches, bounds


class Shelf:
    """A chunk of index entries, with one coordinate-by-document matrix per sketch width."""

    def __init__(self, entries: pa.RecordBatch):
        entries = entries.take(pc.sort_indices(pc.binary_length(entries["sketch"])))
        terms, bounds = unpack_binary_array(entries["terms"], np.uint64)
        self.doc_ids = entries["doc_id"].to_numpy()
        self._impacts = TermVectors(
            terms, unpack_binary_array(entries["impacts"], np.int32)[0], bounds
        )
        sketches, bounds = flatten(entries["sketch"])
        widths = np.diff(bounds)
        self._matrices = [
            sketches[bounds[start] : bounds[end]].reshape(-1, widths[start]).T.copy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(widths)), len(widths)]
            )
        ]

    def upper_bounds(self, queries: TermVectors, slots: range) -> np.ndarray:
        """Return score upper bounds for each query in ``slots`` (rows) and document (columns)."""
        totals = np.zeros((len(slots), len(self.doc_ids)))
        offsets = queries.bounds[slots.start : slots.stop + 1]
        for batch_start in range(offsets[0], offsets[-1], _TERM_BATCH_SIZE):
            batch = slice(batch_start, min(batch_start + _TERM_BATCH_SIZE, offsets[-1]))
            levels = self._levels(queries.terms[batch])
            weights = queries.values[batch]
            for total, (start, end) in zip(
                totals, pairwise((offsets - batch_start).clip(0, len(levels)))
            ):
                if start < end:
                    total += weights[start:end].astype(float) @ levels[
                        start:end
                    ].astype(float)
        return totals.astype(np.int64) * _QUANTIZATION_STEP

    def scores(
        self, queries: TermVectors, slots: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each (query, document) pair."""
        scores = np.zeros(len(slots), np.int64)
        sizes = np.diff(queries.bounds)[slots]
        for start, end in split_by_size(sizes, _LOOKUP_BATCH_SIZE):
            counts = sizes[start:end]
            term_indices = concat_ranges(queries.bounds[slots[start:end]], counts)
            impacts = self._impacts.look_up(
                documents[start:end].repeat(counts), queries.terms[term_indices]
            )
            term_scores = impacts * queries.values[term_indices]
            scores[start:end] = np.add.reduceat(
                term_scores, lengths_to_offsets(counts)[:-1]
            )
        return scores

    def _levels(self, terms: np.ndarray) -> np.ndarray:
        level_pairs = (
            [matrix[coords] for coords in _coordinates(terms, len(matrix))]
            for matrix in self._matrices
        )
        return np.hstack([np.minimum(*pair) for pair in level_pairs])


def _search_task(
    k: int, queries: TermVectors, batches: Iterator[pa.RecordBatch]
) -> TopK:
    top_k = TopK(len(queries), k)
    for index_chunk in map(Shelf, iter_chunks(batches, "terms", 4 << 20)):
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            _rescore(
                index_chunk,
                queries,
                range(len(queries))[start : start + _QUERY_BATCH_SIZE],
                top_k,
            )
    return top_k


def _rescore(
    shelf: Shelf, queries: TermVectors, slot_range: range, top_k: TopK
) -> None:
    """Score documents exactly, in descending order of upper bound.

    The rank cutoff doubles each round, until no remaining candidate can enter the top k.
    """
    upper_bounds = shelf.upper_bounds(queries, slot_range)
    rows, documents = np.nonzero(
        upper_bounds >= np.maximum(top_k.thresholds[slot_range], 1)[:, None]
    )
    order = np.lexsort((-upper_bounds[rows, documents], rows))
    rows, documents = rows[order], documents[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    pending = np.stack(
        [rows + slot_range.start, documents, upper_bounds[rows, documents], ranks]
    )
    cutoff = top_k.k
    while pending.size:
        in_batch = pending[3] < cutoff
        slots, documents = pending[:2, in_batch]
        scores = shelf.scores(queries, slots, documents)
        top_k.offer(
            *(
                values[scores > 0]
                for values in (slots, scores, shelf.doc_ids[documents])
            )
        )
        pending = pending[:, ~in_batch & (pending[2] >= top_k.thresholds[pending[0]])]
        cutoff = 2 * cutoff


def _weight_queries(index: SearchIndex, queries: TermVectors) -> TermVectors:
    """Return ``queries`` with each term's count multiplied by its corpus-wide IDF weight."""
    vocabulary, term_indices = np.unique(queries.terms, return_inverse=True)
    doc_freqs = scan_with_broadcast(
        index.entries.select("terms"),
        vocabulary,
        _count_documents,
        "term long, documents long",
        lambda counts: counts.groupBy("term").agg(
            F.sum("documents").alias("documents")
        ),
    ).toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[doc_freqs["term"].to_numpy()] = [
        math.floor(1000 * math.log((2 * index.documents + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs["documents"].to_pylist()
    ]
    # Drop terms absent from the corpus: they add nothing to scores and only loosen the bounds.
    values = queries.values * weights[term_indices]
    has_weight = values > 0
    return TermVectors(
        queries.terms[has_weight],
        values[has_weight],
        lengths_to_offsets(has_weight)[queries.bounds],
    )


def _count_documents(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> list[Columns]:
    counts = np.zeros(len(vocabulary), np.int64)
    query_terms = pa.array(vocabulary)
    for batch in batches:
        term_indices = pc.index_in(
            pa.array(unpack_binary_array(batch["terms"], np.uint64)[0]), query_terms
        ).drop_null()
        counts += np.bincount(term_indices.to_numpy(), minlength=len(vocabulary))
    return [[np.flatnonzero(counts), counts[counts > 0]]]


def _corpus_size(chunk: pa.RecordBatch) -> Columns:
    bounds = Words.of(chunk["text"], _is_separator).bounds
    return [[np.count_nonzero(np.diff(bounds))], [bounds[-1]]]


def _coordinates(
    terms: np.ndarray, widths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    bits = terms.view(np.int64)
    return bits & (widths - 1), (bits >> 32) & (widths - 1)


def _is_separator(data: np.ndarray) -> np.ndarray:
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    return (data < 0x80) & ~is_ascii_letter(data) & ~is_digit
