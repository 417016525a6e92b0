"""Restore obfuscated words (``1d10t``, ``i d i o t``, ``idiooot``) with a noisy channel model.

Each observed character has a few candidate outputs: itself, a look-alike letter, a word break, or
nothing if it is only a repeat or a filler. The candidates form a lattice, in which the Viterbi
algorithm finds the path that minimizes channel cost plus character language model cost. The model
is trained on the corpus itself, so no word list is needed. Costs are in nats.

The model does not prune n-grams. Its size is bounded by its alphabet: the space, a-z, and four
more symbols. Any other letter is hashed by code point to one of the 30 letter symbols. The model
therefore never exceeds 30 million n-grams, at 12 bytes each.
"""

from __future__ import annotations

import math
import string
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.llm.arrays import to_bytes_list, concat_groups
from grantbook.llm.frames import select_texts
from grantbook.llm.hashing import Memo
from grantbook.llm.lexicon import ngram_counts, word_counts
from grantbook.llm.tasks import map_chunks
from grantbook.llm.words import Words

# The letters that digits and symbols represent in leetspeak.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
}

_LOOK_ALIKE_COST = 2.0
_BREAK_COST = 1.0
_FILLER_COST = 2.0
_DOUBLING_COST = 5.0
_FURTHER_REPEAT_COST = 0.5

_ORDER = 5
_SYMBOL_BITS = 5
_LETTER_SYMBOLS = 30
_SPACE_SYMBOL = 31

# Weight of the lower-order model as a fraction of the total count, so that replicating a large
# corpus leaves the probabilities unchanged. The weight is never less than one count.
_SMOOTHING_SHARE = 2e-7

# Prune paths whose cost exceeds the current best by more than this.
_BEAM_THRESHOLD = 20.0

_IS_PLAIN_SIGN = np.isin(
    np.arange(256), [ord(c) for c in {*string.punctuation} - {*LOOK_ALIKES}]
)
# Byte length of a UTF-8 character, indexed by its leading byte.
_CHARACTER_BYTES = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")
_LETTER = regex.compile(r"[\p{L}\p{M}]")
_AMBIGUOUS = regex.compile(r"[^\p{L}\p{M}]|(?<=(.))\1")


def train_restorer(docs: DataFrame) -> Restorer:
    """Train a :class:`Restorer` by counting all character n-grams in ``docs``."""
    words = word_counts(select_texts(docs, F.lit("").alias("label")))
    symbol = f"IF(c = ' ', {_SPACE_SYMBOL}, 1 + ascii(c) % {_LETTER_SYMBOLS})"
    code = f"aggregate(split(gram, ''), 0, (code, c) -> shiftleft(code, {_SYMBOL_BITS}) + {symbol})"
    counts = (
        ngram_counts(words, _ORDER).groupBy(F.expr(f"{code} AS code")).agg(F.sum("n"))
    )
    codes, counts = (
        column.to_numpy() for column in counts.toArrow().sort_by("code").columns
    )
    prefix_sums = np.append(0, np.cumsum(counts))
    return Restorer(array("i", codes.tobytes()), array("q", prefix_sums.tobytes()))


def restore_texts(docs: DataFrame, restorer: Restorer) -> DataFrame:
    """Return ``(doc_id, text)`` for every row, with restored words lowercased and space-joined."""
    broadcast_restorer = docs.sparkSession.sparkContext.broadcast(restorer)
    return map_chunks(
        select_texts(docs),
        lambda chunk: [
            chunk["doc_id"],
            broadcast_restorer.value.restore(chunk["text"]),
        ],
        "doc_id long, text string",
    )


def split_decoding_units(texts: pa.Array) -> Words:
    """Split texts into decoding units: whitespace-delimited tokens or runs of single characters.

    A trailing punctuation mark is dropped unless it resembles a letter.
    """
    words = Words.of(pc.ascii_lower(texts))
    ends_with_punct = _IS_PLAIN_SIGN[words.data[words.ends - 1]] & (
        words.ends > words.starts + 1
    )
    ends = words.ends - ends_with_punct
    is_single_char = ends - words.starts == _CHARACTER_BYTES[words.data[words.starts]]
    is_continuation = np.zeros(len(ends) + 1, bool)
    is_continuation[1:-1] = is_single_char[1:] & is_single_char[:-1]
    is_continuation[words.bounds] = False
    unit_offsets = np.flatnonzero(~is_continuation)
    doc_offsets = np.searchsorted(unit_offsets, words.bounds)
    return Words(
        words.data,
        words.starts[unit_offsets[:-1]],
        ends[unit_offsets[1:] - 1],
        doc_offsets,
    )


class Restorer:
    """Character n-gram model over space-padded words, with a Viterbi decoder.

    ``codes`` holds the n-grams in ascending order, each with its symbols packed into an integer.
    ``prefix_sums`` holds the cumulative count before each n-gram, followed by the total count.
    """

    def __init__(self, codes: array, prefix_sums: array):
        self._codes, self._running = codes, prefix_sums
        self._smoothing = max(1, prefix_sums[-1] * _SMOOTHING_SHARE)
        self._shorter = lru_cache(1 << 16)(self._probability)
        self._cost = lru_cache(1 << 17)(
            lambda ngram: -math.log(self._probability(ngram))
        )
        self._best_path = lru_cache(1 << 17)(self._viterbi)
        self._memo = Memo(
            lambda units: (self.restore_unit(unit).encode() for unit in units)
        )

    def __reduce__(self) -> tuple[type[Restorer], tuple]:
        return Restorer, (self._codes, self._running)

    def counts(self, ngram: str) -> tuple[int, int]:
        """Return the count of ``ngram`` and the total count of n-grams with the same context."""
        code = 0
        for char in ngram:
            symbol = _SPACE_SYMBOL if char == " " else 1 + ord(char) % _LETTER_SYMBOLS
            code = code << _SYMBOL_BITS | symbol
        # N-grams with the same context are contiguous in the sorted codes.
        codes = self._codes
        prefix_sums = self._running
        context = code >> _SYMBOL_BITS
        start = bisect_left(codes, context << _SYMBOL_BITS)
        max_end = min(start + (1 << _SYMBOL_BITS), len(codes))
        end = bisect_left(codes, (context + 1) << _SYMBOL_BITS, start, max_end)
        i = bisect_left(codes, code, start, end)
        ngram_count = (
            prefix_sums[i + 1] - prefix_sums[i] if i < end and codes[i] == code else 0
        )
        return ngram_count, prefix_sums[end] - prefix_sums[start]

    def restore(self, texts: pa.Array) -> list[str]:
        units = split_decoding_units(texts)
        restored = concat_groups(
            units.mapped(self._memo).dictionary_decode(), units.bounds
        )
        return [text.rstrip().decode() for text in to_bytes_list(restored)]

    def restore_unit(self, unit: bytes) -> str:
        """Return the restored words, each followed by a space, or "" if ``unit`` has no letters."""
        observed = unit.decode(errors="replace").lower()
        if not (observed.isalpha() or _LETTER.search(observed)):
            return ""
        ambiguous_positions = [match.start() for match in _AMBIGUOUS.finditer(observed)]
        if not ambiguous_positions:
            return f"{observed} "
        # Paths diverge at the first ambiguous character and converge once the last leaves the context.
        start = ambiguous_positions[0]
        end = ambiguous_positions[-1] + _ORDER
        context = f" {observed[:start]}"[1 - _ORDER :]
        decoded = self._best_path(context, observed[start:end], end > len(observed))
        return observed[:start] + decoded + f"{observed} "[end:]

    def _viterbi(self, left_context: str, observed: str, closes: bool) -> str:
        """Return the lowest-cost decoding of ``observed``.

        Each state is a suffix of the current word and maps to a cost and a backpointer.
        """
        paths = {left_context: (0.0, None)}
        for candidates in _lattice(left_context, observed, closes):
            beam_cutoff = min(cost for cost, _ in paths.values()) + _BEAM_THRESHOLD
            next_paths = {}
            for context, (path_cost, backpointer) in paths.items():
                if path_cost > beam_cutoff:
                    continue
                for candidate, channel_cost in candidates:
                    state, cost, node = context, path_cost + channel_cost, backpointer
                    if candidate and not candidate == context == " ":
                        ngram = context + candidate
                        state = " " if candidate == " " else ngram[1 - _ORDER :]
                        cost, node = cost + self._cost(ngram), (candidate, backpointer)
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, node
            paths = next_paths
        letters, (_, backpointer) = [], min(paths.values(), key=lambda path: path[0])
        while backpointer:
            letter, backpointer = backpointer
            letters.append(letter)
        return "".join(reversed(letters))

    def _probability(self, ngram: str) -> float:
        """Return P(last character | context), interpolated with the lower-order estimates."""
        lower_order = self._shorter(ngram[1:]) if len(ngram) > 1 else 1 / 256
        ngram_count, context_count = self.counts(ngram)
        return (ngram_count + self._smoothing * lower_order) / (
            context_count + self._smoothing
        )


def _lattice(
    left_context: str, observed: str, closes: bool
) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's candidates and channel costs, then a word break if ``closes``."""
    previous, repeats = left_context[-1], 0
    for char in observed:
        previous, repeats = char, repeats + 1 if char == previous else 0
        if _LETTER.match(char):
            candidates = [(char, 0.0)]
            if repeats:
                candidates.append(
                    ("", _FURTHER_REPEAT_COST if repeats > 1 else _DOUBLING_COST)
                )
        else:
            candidates = [
                (letter, _LOOK_ALIKE_COST) for letter in LOOK_ALIKES.get(char, "")
            ]
            candidates.append((" ", _BREAK_COST))
            candidates.append(("", _FURTHER_REPEAT_COST if repeats else _FILLER_COST))
        yield candidates
    if closes:
        yield [(" ", 0.0)]
