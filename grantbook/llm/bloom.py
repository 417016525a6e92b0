"""Distributed duplicate detection with a pair of Bloom filters: seen-once and seen-twice.

A hash sets one bit in each byte of one 64-bit word. When two seen-once filters intersect in every
byte of a word, the intersection is added to the seen-twice filter, which therefore contains every
duplicate hash plus a few false positives. Each task builds local filter pairs and shuffles only
their non-zero words. Executors merge them by the same rule, one segment at a time.

The seen-once filter grows with the corpus and is never collected to the driver. The seen-twice
filter is folded down to the size needed for the duplicates, so unique hashes take no space in it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.llm.arrays import pack_binary_array, run_start_mask, unpack_binary_array
from grantbook.llm.tasks import Columns, iter_chunks, map_batches
from grantbook.plans.lineage import counted, scratch_scope

# At this load factor, the folded filter's false positive rate is below 0.1%.
_REPEATS_PER_WORD = 2

_MIN_SEGMENTS = 256
_MAX_SEGMENT_WORDS = 1 << 20
_CHUNKS_PER_PAIR = 16
_MASK_BITS = 24
_SPARSE_WORD_DTYPE = np.dtype([("index", "<i8"), ("once", "<u8"), ("twice", "<u8")])


@dataclass(frozen=True)
class BloomFilter:
    """A folded Bloom filter. ``full_size`` is the number of ``words`` it had before folding."""

    full_size: int
    words: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        indices, masks = _locate(hashes, self.full_size)
        return self.words[indices % len(self.words)] & masks == masks


@scratch_scope()
def seen_twice(
    texts: DataFrame,
    hashes_in: Callable[[pa.Array], np.ndarray],
    n_hashes: int,
    max_bytes: int,
) -> BloomFilter:
    """Build a Bloom filter of the duplicate hashes that ``hashes_in`` produces from ``text``.

    ``n_hashes`` is an upper bound on the total number of hashes. The filter uses about four bytes
    per duplicate hash. Capping it at ``max_bytes`` raises the false positive rate but never causes
    false negatives.
    """
    # Allocate one word per hash so that chance intersections are rare.
    size = max(1, n_hashes)
    segment_words = min(math.ceil(size / _MIN_SEGMENTS), _MAX_SEGMENT_WORDS)

    def build_partial_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunk_hashes = (hashes_in(chunk["text"]) for chunk in iter_chunks(batches))
        while hashes := list(islice(chunk_hashes, _CHUNKS_PER_PAIR)):
            entries = np.zeros(sum(map(len, hashes)), _SPARSE_WORD_DTYPE)
            entries["index"], entries["once"] = _locate(np.concatenate(hashes), size)
            merged = _merge_sparse_words(entries)
            segments = merged["index"] // segment_words
            starts = np.flatnonzero(run_start_mask(segments))
            yield [
                segments[starts],
                pack_binary_array(merged, np.append(starts, len(merged))),
            ]

    partials = map_batches(
        texts.select("text"), build_partial_filters, "segment int, words binary"
    )
    partials = partials.repartition("segment").sortWithinPartitions("segment")
    merge = partial(_merge, segment_words)
    twice_df, n_nonzero = counted(map_batches(partials, merge, "word long, bits long"))
    words = np.zeros(
        max(1, min(n_nonzero // _REPEATS_PER_WORD, max_bytes // 8)), np.int64
    )
    indices, bits = (
        twice_df.groupBy(F.col("word") % len(words))
        .agg(F.bit_or("bits"))
        .toArrow()
        .columns
    )
    words[indices.to_numpy()] = bits.to_numpy()
    return BloomFilter(size, words.view(np.uint64))


def _locate(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index (from its high bits) and bit mask (from its low bits)."""
    masks = np.zeros(len(hashes), np.uint64)
    for byte in range(8):
        masks |= np.uint64(1 << 8 * byte) << (hashes >> 3 * byte & 7)
    return (hashes >> _MASK_BITS).astype(np.int64) % size, masks


def _merge(segment_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge partial filters and yield the non-zero seen-twice words.

    The input must be sorted by segment. Only one segment is held in memory at a time.
    """
    for segment, partials in groupby(_group_by_segment(batches), itemgetter(0)):
        once, twice = np.zeros((2, segment_words), np.uint64)
        for _, entries in partials:
            indices = entries["index"] % segment_words
            twice[indices] |= entries["twice"] | _intersect_words(
                once[indices], entries["once"]
            )
            once[indices] |= entries["once"]
        nonzero = np.flatnonzero(twice)
        yield [segment * segment_words + nonzero, twice[nonzero].view(np.int64)]


def _group_by_segment(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        segments = batch["segment"].to_numpy()
        words, offsets = unpack_binary_array(batch["words"], _SPARSE_WORD_DTYPE)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(segments)), len(segments)]
        ):
            yield int(segments[start]), _merge_sparse_words(
                words[offsets[start] : offsets[end]]
            )


def _merge_sparse_words(words: np.ndarray) -> np.ndarray:
    """Merge the sparse ``words`` of several filter pairs into a single pair, sorted by index."""
    words = words[np.argsort(words["index"])]
    # Merge entries with the same index pairwise. Each round halves them, so even hot keys are fast.
    while not (is_first := run_start_mask(words["index"])).all():
        positions = np.arange(len(words))
        odd = np.flatnonzero(
            (positions - np.maximum.accumulate(positions * is_first)) % 2
        )
        once, twice = words["once"], words["twice"]
        twice[odd - 1] |= twice[odd] | _intersect_words(once[odd - 1], once[odd])
        once[odd - 1] |= once[odd]
        words = np.delete(words, odd)
    return words


def _intersect_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return ``a & b`` where every byte is non-zero (so it could contain a hash), otherwise 0."""
    overlap = a & b
    return overlap * overlap.view(np.uint8).reshape(-1, 8).all(axis=1)
