"""Variable-length encoding of 32-bit integers with separate control and data streams.

This is the Stream VByte layout (Lemire, Kurz and Rupp, 2018). A value takes one to four data bytes,
little-endian. One control byte holds the lengths of four values, two bits each, least significant
first. A lookup table maps each control byte to a mask of which of the 16 decoded bytes come from
the data, so decoding is one lookup and one masked copy, with no loop over values.

Sequences are encoded in batches. Each is zero-padded to a whole control byte, so that it can be
moved and decoded independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from grantbook.llm.arrays import pack_binary_array, lengths_to_offsets

_VALUE_DTYPE = np.dtype("<u4")
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_STORED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_DATA_SIZE = _LENGTHS.sum(axis=1)


def control_sizes(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes for sequences of length ``counts``."""
    return (counts + 3) // 4


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each sequence delimited by ``offsets`` into control bytes and data bytes."""
    counts = np.diff(offsets)
    padded = np.insert(
        values.astype(_VALUE_DTYPE), np.repeat(offsets[1:], -counts % 4), 0
    )
    codes = sum((padded > limit).view(np.uint8) for limit in (0xFF, 0xFFFF, 0xFFFFFF))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8)[_STORED_BYTES.take(control, axis=0).ravel()]
    control_offsets = lengths_to_offsets(control_sizes(counts))
    data_offsets = lengths_to_offsets(_DATA_SIZE[control])[control_offsets]
    return pack_binary_array(control, control_offsets), pack_binary_array(
        data, data_offsets
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive sequences of length ``counts`` into one flat array."""
    padded = np.zeros(4 * len(control), _VALUE_DTYPE)
    padded.view(np.uint8)[_STORED_BYTES.take(control, axis=0).ravel()] = data
    padding = np.repeat(np.cumsum(counts), -counts % 4)
    return np.delete(padded, padding + np.arange(len(padding)))
