"""Ragged arrays stored as flat values and offsets: item i is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each element of the flat array belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges that each total under ``limit``, excluding their last item."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts``, ``lengths`` and ``step``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions below ``length`` that are covered by at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    if not len(strings) or data_buffer is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0] if offsets[0] else offsets


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into an Arrow binary array holding the raw bytes of each item."""
    offsets = np.ascontiguousarray(offsets, np.int64)
    byte_offsets = offsets * values.itemsize if values.itemsize > 1 else offsets
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    packed: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into values and offsets. Inverse of :func:`pack_binary_array`."""
    data, byte_offsets = flatten(packed)
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_groups(strings: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate ``strings`` into one binary value per group, as given by ``group_offsets``."""
    data, byte_offsets = flatten(strings)
    return pack_binary_array(data, byte_offsets[group_offsets])


def to_bytes_list(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
