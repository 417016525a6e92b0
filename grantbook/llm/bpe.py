"""Byte-level BPE encoding and decoding with a pair occurrence index.

Instead of searching for the best pair word by word, a task concatenates all uncached words in a
chunk of its partition and indexes the positions of every mergeable pair. Merges are applied in
ascending rank order, each to all of its occurrences, and a merge only updates the index entries of
the two pairs it creates. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from grantbook.llm.arrays import (
    to_bytes_list,
    lengths_to_offsets,
    concat_groups,
    to_list_array,
    split_by_size,
)
from grantbook.llm.frames import select_texts
from grantbook.llm.tasks import Columns, map_batches, map_chunks
from grantbook.llm.vocabulary import (
    ID_TYPE,
    WordwiseEncoder,
    is_plain_byte_level,
    read_tokenizer,
)

# Pre-tokenization pattern that byte-level tokenizers use to split text before merging.
_PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Sentinel that separates pre-tokens and replaces symbols consumed by a merge. Never part of a pair.
_GAP = -1

# Chunk sizes that limit memory use: token ids and their bytes take many times the size of the text,
# and the pair index about 100 times the size of the uncached words.
_TEXT_BYTES, _INDEXED_BYTES = 512 << 10, 64 << 10


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize every row into ``(doc_id, ids)``, including duplicates and null ``doc_id`` rows.

    The ids match the ``tokenizers`` library with ``add_special_tokens=False``, and empty text
    yields an empty array. Each document is encoded by a single task, which needs about 30 times
    the document's size in memory.
    """
    codec = _broadcast_codec(docs, tokenizer_file)
    return map_chunks(
        select_texts(docs),
        lambda chunk: [
            chunk["doc_id"],
            to_list_array(*codec.value.encode(chunk["text"])),
        ],
        "doc_id long, ids array<int>",
        size=_TEXT_BYTES,
    )


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode every ``(doc_id, ids)`` row into ``(doc_id, text)``.

    Special tokens are kept in the output, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = _broadcast_codec(encoded, tokenizer_file)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, end in split_by_size(lengths, _TEXT_BYTES // ID_TYPE.itemsize):
                ids = batch["ids"][start:end].flatten().fill_null(_GAP).to_numpy()
                texts = codec.value.decode(ids, lengths_to_offsets(lengths[start:end]))
                yield [batch["doc_id"][start:end], texts]

    rows = encoded.selectExpr("CAST(doc_id AS long)", "CAST(ids AS array<long>)")
    return map_batches(rows, decode_partition, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and then decode each row on the same worker, returning ``(doc_id, ids, decoded)``."""
    codec = _broadcast_codec(docs, tokenizer_file)

    def encode_and_decode(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = codec.value.encode(chunk["text"])
        return [
            chunk["doc_id"],
            to_list_array(ids, offsets),
            codec.value.decode(ids, offsets),
        ]

    schema = "doc_id long, ids array<int>, decoded string"
    return map_chunks(select_texts(docs), encode_and_decode, schema, size=_TEXT_BYTES)


def _broadcast_codec(df: DataFrame, tokenizer_file: str | None) -> Broadcast[Codec]:
    return df.sparkSession.sparkContext.broadcast(Codec(read_tokenizer(tokenizer_file)))


class Codec:
    """Byte-level BPE encoder and decoder built from a ``tokenizers`` JSON definition."""

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        definition = json.loads(tokenizer_json)
        model = definition["model"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_plain_bpe = model["type"] == "BPE" and not any(map(model.get, options))
        if not (is_plain_bpe and is_plain_byte_level(definition)):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

        vocab, alphabet = model["vocab"], _byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        id_to_rank = {merged: rank for rank, (_, _, merged) in enumerate(self._merges)}
        if any(
            id_to_rank.get(part, -1) > rank
            for pair, rank in self._ranks.items()
            for part in pair
        ):
            raise ValueError(
                "a merge is ranked ahead of a merge that makes one of its parts"
            )

        self._byte_ids = [vocab[char] for char in alphabet]
        self._splitter = ByteLevel(add_prefix_space=False)
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_token = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {i: text.encode() for text, i in self._added.items()}
        id_to_bytes |= {
            i: bytes(map(char_to_byte.get, t))
            for t, i in vocab.items()
            if i not in id_to_bytes
        }
        # All unknown ids map to an extra empty entry at the end.
        token_bytes = [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.encode = WordwiseEncoder(definition, self._encode_pieces)

    def __reduce__(self) -> tuple[type[Codec], tuple[str]]:
        return Codec, (self._json,)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return [
            text.decode(errors="replace")
            for text in to_bytes_list(concat_groups(tokens, offsets))
        ]

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        for start, end in split_by_size(
            np.fromiter(map(len, pieces), np.int64), _INDEXED_BYTES
        ):
            symbols, piece_offsets = self._lay_out(pieces[start:end])
            self._merge(symbols)
            merged = np.array(symbols)
            is_token = merged != _GAP
            packed = merged[is_token].astype(ID_TYPE).tobytes()
            byte_offsets = (
                lengths_to_offsets(is_token)[piece_offsets] * ID_TYPE.itemsize
            )
            yield from (packed[a:b] for a, b in pairwise(byte_offsets.tolist()))

    def _lay_out(self, pieces: list[bytes]) -> tuple[list[int], list[int]]:
        """Return the initial symbol sequence and the offsets of the pieces within it.

        Each byte or added token is one symbol, and pre-tokens are delimited by ``_GAP``.
        """
        symbols, offsets = [_GAP], [0]
        for piece in pieces:
            for part in self._added_token.split(piece.decode(errors="replace")):
                if part in self._added:
                    symbols += (self._added[part], _GAP)
                    continue
                for word in self._pre_tokens(part):
                    symbols += map(self._byte_ids.__getitem__, word.encode())
                    symbols.append(_GAP)
            offsets.append(len(symbols))
        return symbols, offsets

    def _pre_tokens(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens.

        Non-ASCII text is delegated to the tokenizer, whose own Unicode tables define the letters.
        """
        if text.isascii():
            return _PRE_TOKEN.findall(text)
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]

    def _merge(self, symbols: list[int]) -> None:
        """Apply all merges in place, storing each merged token at its first byte's position."""
        get_rank = self._ranks.get
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        occurrences = defaultdict(list)
        for position, rank in enumerate(map(get_rank, pairwise(symbols))):
            if rank is not None:
                occurrences[rank].append(position)

        rank_heap = sorted(occurrences)
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._merges[rank]
            for position in sorted(occurrences.pop(rank)):
                right_pos = next_pos[position]
                # Skip stale entries where an earlier merge consumed either symbol.
                if symbols[position] != left or symbols[right_pos] != right:
                    continue
                before = prev_pos[position]
                after = next_pos[right_pos]
                symbols[position], symbols[right_pos] = merged, _GAP
                next_pos[position], prev_pos[after] = after, position
                for first, second in ((before, position), (position, after)):
                    new_rank = get_rank((symbols[first], symbols[second]))
                    if new_rank is not None:
                        if new_rank not in occurrences:
                            heapq.heappush(rank_heap, new_rank)
                        occurrences[new_rank].append(first)


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]
