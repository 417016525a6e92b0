"""Vectorized word splitting for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from grantbook.llm.arrays import flatten
from grantbook.llm.hashing import Memo, hash_slices


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, or tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    return (lower >= ord("a")) & (lower <= ord("z"))


@dataclass(frozen=True)
class Words:
    """The word spans of a batch of texts, in order.

    ``starts`` and ``ends`` are offsets into ``data``, the concatenated bytes of the texts. Text i
    contains the words from ``bounds[i]`` up to, but not including, ``bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_space,
    ) -> Words:
        data, text_offsets = flatten(texts)
        in_word = ~is_separator(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def mapped(self, memo: Memo) -> pa.DictionaryArray:
        return memo(self.data, self.starts, self.ends)

    def totals(self, memo: Memo, width: int) -> np.ndarray:
        """Sum word vectors per text. ``memo`` maps each word to ``width`` float32 values."""
        mapped = self.mapped(memo)
        lookup_table = flatten(mapped.dictionary)[0].view(np.float32).reshape(-1, width)
        totals = np.zeros((len(self.bounds) - 1, width))
        non_empty = np.flatnonzero(np.diff(self.bounds))
        vectors = lookup_table.take(mapped.indices.to_numpy(), axis=0)
        totals[non_empty] = np.add.reduceat(
            vectors, self.bounds[non_empty], dtype=np.float64
        )
        return totals
