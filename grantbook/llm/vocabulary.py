"""Tokenizer loading, and memoized word-level encoding so each distinct word is encoded once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa

from grantbook.llm.arrays import flatten, unpack_binary_array
from grantbook.llm.hashing import Memo
from grantbook.llm.words import is_ascii_letter, is_space

ID_TYPE = np.dtype("<u4")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def read_tokenizer(file: str | None = None) -> str:
    """The JSON of a ``tokenizers`` file; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Only the submitting machine needs the file. Truncation and padding are switched off.
    """
    path = (
        Path(file) if file else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    config = json.loads(path.read_text(encoding="utf-8"))
    return json.dumps(config | {"truncation": None, "padding": None})


def is_plain_byte_level(config: Mapping[str, Any]) -> bool:
    """Return whether only the standard byte-level regex splits text, so tokens never span words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config.get("added_tokens", [])
        )
    )


class WordwiseEncoder:
    """Encodes texts segment by segment for a plain byte-level tokenizer.

    Texts are split only at positions that no token can span, so a segment encodes the same in
    isolation as in context. ``encode_segments`` returns each segment's ids as ``ID_TYPE`` bytes.
    """

    def __init__(
        self,
        config: Mapping[str, Any],
        encode_segments: Callable[[list[bytes]], Iterable[bytes]],
    ):
        self._added = [
            token["content"].encode() for token in config.get("added_tokens", [])
        ]
        self._memo = Memo(encode_segments)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the per-text offsets into them."""
        data, text_offsets = flatten(texts)
        is_split = _find_safe_split_points(data)
        content = data.tobytes()
        for token in self._added:
            start = -1
            while (start := content.find(token, start + 1)) >= 0:
                is_split[start + 1 : start + len(token)] = False
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        ids, offsets = unpack_binary_array(
            self._memo(data, splits[:-1], splits[1:]).dictionary_decode(), ID_TYPE
        )
        return ids, offsets[np.searchsorted(splits, text_offsets)]


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed to be pre-token boundaries.

    These are the start of whitespace, between an ASCII letter and a following ASCII non-letter, and
    between a single line feed and a following ASCII letter.
    """
    space = is_space(data)
    letter = is_ascii_letter(data)
    non_ascii = data >= 0x80
    non_space = ~space
    non_ascii_indices = np.flatnonzero(non_ascii)
    non_space[non_ascii_indices] = ~np.isin(
        data[non_ascii_indices - 1], _UNICODE_SPACE_BYTES
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        non_space[:-1] & space[1:] | letter[:-1] & ~(letter | non_ascii)[1:]
    )
    is_split[2:-1] |= non_space[:-2] & (data[1:-1] == ord("\n")) & letter[2:]
    return is_split
