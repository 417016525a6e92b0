"""Array operations for sampling and comparing suffixes in a word-level sparse suffix array.

A window is a sequence of ``min_words`` words. Its anchor is the position of its minimiser, the
n-gram of ``head`` words with the smallest hash. Selection depends only on content, so equal windows
have their anchors at the same offset, and adjacent windows usually share an anchor. Only suffixes
at anchors are kept, truncated to the words that their windows span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from grantbook.llm.arrays import (
    pack_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    unpack_binary_array,
)
from grantbook.llm.hashing import hash_windows
from grantbook.llm.words import Words

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """The row index, word position, ``head`` hash, and first and last window of each anchor.

    Positions are word offsets into the concatenated texts.
    """

    rows: np.ndarray
    positions: np.ndarray
    heads: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray

    def where(self, selection: np.ndarray) -> Anchors:
        return Anchors(*(values[selection] for values in self))


@dataclass(frozen=True)
class SuffixSampling:
    """A sampling scheme in which all copies of a ``min_words`` window share a sampled suffix."""

    min_words: int

    @property
    def reach(self) -> int:
        """The number of words in a window outside its minimiser, about twice the anchor spacing."""
        return self.min_words * 3 // 5

    @property
    def head(self) -> int:
        return self.min_words - self.reach

    def anchors(self, words: Words, hashes: np.ndarray) -> Anchors:
        heads = hash_windows(hashes, self.head)
        # Store the position in the low 32 bits so that ties resolve to the leftmost hash.
        min_keys = heads & ~_LOW_32_MASK | np.arange(len(heads), dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        rows = parent_indices(words.bounds)
        windows = np.flatnonzero(rows[: len(min_keys)] == rows[self.min_words - 1 :])
        minimiser_positions = (min_keys[windows] & _LOW_32_MASK).astype(np.int64)
        is_first = run_start_mask(minimiser_positions)
        positions = minimiser_positions[is_first]
        is_last = np.roll(is_first, -1)
        heads = heads[positions].view(np.int64)
        return Anchors(
            rows[positions], positions, heads, windows[is_first], windows[is_last]
        )

    def contexts(
        self, anchors: Anchors, hashes: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Return each head's left (reversed) and right context as non-zero 64-bit word hashes."""
        codes = hashes | np.uint64(1)
        left_lengths = anchors.positions - anchors.first_windows
        right_lengths = anchors.last_windows + self.reach - anchors.positions
        return (
            pack_binary_array(
                codes[concat_ranges(anchors.positions - 1, left_lengths, -1)],
                lengths_to_offsets(left_lengths),
            ),
            pack_binary_array(
                codes[concat_ranges(anchors.positions + self.head, right_lengths)],
                lengths_to_offsets(right_lengths),
            ),
        )

    def repeats(
        self,
        heads: np.ndarray,
        left_contexts: pa.Array,
        right_contexts: pa.Array,
        ranks: np.ndarray,
    ) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
        """Find and extend matches among suffixes sorted by ``heads`` and ``right_contexts``.

        ``ranks`` orders the suffixes by corpus position. Yields ``(is_copy, rows, starts, ends)``
        with offsets relative to the anchors: first the spans of windows that occur anywhere else,
        then the spans of windows that occur earlier.

        Suffixes whose right contexts share a prefix are adjacent, and the same holds on the left
        after sorting by ``left_contexts``. Two windows are equal if they share a run in both orders.
        """
        group_ids = np.cumsum(run_start_mask(heads))
        left = self._matrix(group_ids, left_contexts)
        right = self._matrix(group_ids, right_contexts)
        left_order = np.argsort(left.view(f"S{left.strides[0]}").ravel())
        left_lcp = _common_prefix_lengths(left[left_order])
        right_lcp = _common_prefix_lengths(right)
        left_runs = np.empty(len(heads), np.int64)
        min_extent = np.full((2, len(heads)), self.reach)
        max_extent = np.full((2, len(heads)), -1)
        for extent in range(self.reach + 1):
            left_runs[left_order] = np.cumsum(left_lcp < extent)
            right_runs = np.cumsum(right_lcp < self.reach - extent)
            rows = np.flatnonzero(
                (left[:, extent] > 0) & (right[:, self.reach - extent] > 0)
            )
            _, window_ids = np.unique(
                left_runs[rows] << 32 | right_runs[rows], return_inverse=True
            )
            min_ranks = np.full(len(rows), len(heads))
            max_ranks = np.zeros(len(rows), np.int64)
            np.minimum.at(min_ranks, window_ids, ranks[rows])
            np.maximum.at(max_ranks, window_ids, ranks[rows])
            for kind, other_ranks in enumerate((max_ranks[window_ids], ranks[rows])):
                matched = rows[min_ranks[window_ids] < other_ranks]
                min_extent[kind, matched] = np.minimum(
                    min_extent[kind, matched], extent
                )
                max_extent[kind, matched] = extent
        for kind in (0, 1):
            rows = np.flatnonzero(max_extent[kind] >= 0)
            yield bool(kind), rows, -max_extent[
                kind, rows
            ], self.min_words - min_extent[kind, rows]

    def _matrix(self, group_ids: np.ndarray, contexts: pa.Array) -> np.ndarray:
        """Build one row per suffix: its head's group id followed by its zero-padded context."""
        codes, offsets = unpack_binary_array(contexts, np.uint64)
        matrix = np.zeros((len(group_ids), self.reach + 2), np.uint64)
        matrix[:, 0] = group_ids
        matrix[:, 1:][np.arange(self.reach + 1) < np.diff(offsets)[:, None]] = codes
        return matrix


def _common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return each context's longest common prefix (LCP) length with the previous row's context.

    The length is in words, and is -1 for the first row and wherever the heads differ.
    """
    is_match = (matrix[1:] == matrix[:-1]) & (matrix[1:] > 0)
    return np.append(-1, is_match.argmin(axis=1) - 1)
