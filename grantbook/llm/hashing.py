"""Vectorized hashing of byte array slices, and a result cache keyed by those hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from grantbook.llm.arrays import pack_binary_array, flatten

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_SLICE_BYTES = 32


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a platform-independent 64-bit hash of each ``data[start:end]``.

    Short slices are hashed in vectorized eight-byte steps. Long slices are rare and are hashed
    individually.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _MULTIPLIERS[1]
    hashes = _mix_hashes(
        hashes, uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SLICE_BYTES, 8):
        remaining = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = _mix_hashes(hashes[pending], blocks)
        pending = pending[remaining > 8]
    hashes[pending] = list(
        map(xxh3_64_intdigest, _slice_bytes(data, starts[pending], ends[pending]))
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, bounds = flatten(strings)
    return hash_slices(data, bounds[:-1], bounds[1:])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive ``hashes``, in log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = _mix_hashes(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def hash_windows_at(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash only the windows of ``width`` consecutive ``hashes`` that begin at ``starts``."""
    window_hashes = hashes[starts]
    for offset in range(1, width):
        window_hashes = _mix_hashes(window_hashes, hashes[offset:][starts])
    return window_hashes


class Memo:
    """Memoizes an expensive function of byte strings, since most words in a text repeat.

    The cache is an open-addressing table of 64-bit hashes stored in numpy arrays. All cache misses
    in a call are passed to the function as one batch. The cache is cleared when full, which
    affects performance but never results.
    """

    def __init__(
        self,
        function: Callable[[list[bytes]], Iterable[bytes]],
        max_entries: int = 1 << 21,
        max_bytes: int = 48 << 20,
    ):
        self._function = function
        self._max_entries = max_entries
        self._max_bytes = max_bytes
        self._reset(0)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.DictionaryArray:
        """Return the function's result for each ``data[start:end]``."""
        has_capacity = self._size + len(starts) < len(self._bounds)
        if not has_capacity or self._bounds[self._size] > self._max_bytes:
            self._reset(max(self._max_entries, len(starts)))
        slots, misses = self._place(hash_slices(data, starts, ends) | np.uint64(1))
        values = list(self._function(_slice_bytes(data, starts[misses], ends[misses])))
        self._entries[slots[misses]] = self._size + np.arange(len(misses))
        self._append(*flatten(pa.array(values, pa.large_binary())))
        cached_values = pack_binary_array(self._values, self._bounds[: self._size + 1])
        return pa.DictionaryArray.from_arrays(
            self._entries[slots], cached_values, safe=False
        )

    def _reset(self, capacity: int) -> None:
        n_slots = 2 << max(capacity - 1, 0).bit_length()
        self._keys, self._entries = np.zeros(n_slots, np.uint64), np.zeros(
            n_slots, np.int32
        )
        self._values, self._bounds = np.zeros(0, np.uint8), np.zeros(
            capacity + 1, np.int64
        )
        self._size = 0

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert ``hashes`` by linear probing.

        Return the slot of each hash, and one input index per newly inserted hash.
        """
        keys, slot_mask = self._keys, len(self._keys) - 1
        slots = (hashes >> np.uint64(32)).view(np.int64) & slot_mask
        pending = np.flatnonzero(keys[slots] != hashes)
        misses = [pending[:0]]
        while len(pending):
            candidates = pending[keys[slots[pending]] == 0]
            self._entries[slots[candidates]] = candidates
            inserted = candidates[self._entries[slots[candidates]] == candidates]
            keys[slots[inserted]] = hashes[inserted]
            misses.append(inserted)
            pending = pending[keys[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) & slot_mask
        return slots, np.concatenate(misses)

    def _append(self, values: np.ndarray, bounds: np.ndarray) -> None:
        used_bytes = self._bounds[self._size]
        if used_bytes + len(values) > len(self._values):
            resized = np.empty(2 * used_bytes + len(values), np.uint8)
            resized[:used_bytes] = self._values[:used_bytes]
            self._values = resized
        self._values[used_bytes : used_bytes + len(values)] = values
        self._bounds[self._size : self._size + len(bounds)] = used_bytes + bounds
        self._size += len(bounds) - 1


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = hashes * _MULTIPLIERS[0]
    mixed += values
    for multiplier in _MULTIPLIERS:
        mixed ^= mixed >> np.uint64(32)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    content = data.tobytes()
    return [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
