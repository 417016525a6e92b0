"""Corpus-wide word and character n-gram counts, used to train the lightweight models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.llm.arrays import pack_binary_array, lengths_to_offsets
from grantbook.llm.tasks import Columns, iter_chunks, map_batches
from grantbook.llm.words import Words, is_ascii_letter

# Matches up to 64 letters and combining marks. Longer runs, as in scripts without spaces, are split
# into several words.
LETTER_WORD = r"\p{L}[\p{L}\p{M}]{0,63}"

_CHUNKS_PER_COUNT = 16


def split_letter_tokens(texts: pa.Array) -> Words:
    """Pre-tokenize cheaply on ASCII non-letters. ``LETTER_WORD`` finds the words in each token."""
    return Words.of(pc.ascii_lower(texts), _is_ascii_non_letter)


def word_counts(texts: DataFrame) -> DataFrame:
    """Count lowercased ``LETTER_WORD`` matches per label, returning ``(label, word, n)``.

    Expects non-null ``(label, text)`` rows.
    """
    schema = "label string, token binary, n long"
    words = F.regexp_extract_all(
        F.lower(F.col("token").cast("string")), F.lit(LETTER_WORD), 0
    )
    token_counts = _sum_counts(
        map_batches(texts.select("label", "text"), _count_tokens, schema), "token"
    )
    return _sum_counts(token_counts.withColumn("word", F.explode(words)), "word")


def ngram_counts(words: DataFrame, max_length: int) -> DataFrame:
    """Count character n-grams in the output of :func:`word_counts`, returning ``(label, gram, n)``.

    Words are padded with a space on each side. Only the longest n-gram at each position is counted
    directly; shorter n-grams are derived from its prefixes.
    """
    positions = words.selectExpr(
        "label",
        "n",
        "' ' || word || ' ' AS padded",
        "explode(sequence(1, length(word) + 2)) start",
    )
    longest_ngrams = _sum_counts(
        positions, f"substring(padded, start, {max_length}) AS longest"
    )
    prefix_lengths = longest_ngrams.selectExpr(
        "*", "explode(sequence(1, length(longest))) AS length"
    )
    return _sum_counts(prefix_lengths, "left(longest, length) AS gram")


def _sum_counts(counts: DataFrame, key_expr: str) -> DataFrame:
    return counts.groupBy("label", F.expr(key_expr)).agg(F.sum("n").alias("n"))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    chunks = iter_chunks(batches)
    while by_label := _tokens_by_label(islice(chunks, _CHUNKS_PER_COUNT)):
        for label, tokens in by_label.items():
            distinct_tokens, counts = pa.chunked_array(tokens).value_counts().flatten()
            yield [pa.repeat(label, len(counts)), distinct_tokens, counts]


def _tokens_by_label(chunks: Iterator[pa.RecordBatch]) -> dict[str, list[pa.Array]]:
    by_label = defaultdict(list)
    for chunk in chunks:
        for label in chunk["label"].unique().to_pylist():
            tokens = split_letter_tokens(
                chunk["text"].filter(pc.equal(chunk["label"], label))
            )
            letters = tokens.data[~_is_ascii_non_letter(tokens.data)]
            by_label[label].append(
                pack_binary_array(
                    letters, lengths_to_offsets(tokens.ends - tokens.starts)
                )
            )
    return by_label


def _is_ascii_non_letter(data: np.ndarray) -> np.ndarray:
    return (data < 0x80) & ~is_ascii_letter(data)
