"""Tests for the array and hashing helpers against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from grantbook.llm.arrays import flatten, split_by_size
from grantbook.llm.hashing import Memo, hash_strings, hash_windows
from grantbook.llm.words import Words
from tests.llm.corpus import words_of

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text(" \t\n\x0b\x1caé ", max_size=12)))
def test_splits_words_on_whitespace_and_text_boundaries(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    tokens_by_text = [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert tokens_by_text == list(map(words_of, texts))


def test_hashes_match_iff_strings_are_equal():
    strings = [
        b"\0" * n + suffix for n in range(70) for suffix in (b"", b"a", b"a\0")
    ] * 2
    hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(zip(strings, hashes))) == len(set(hashes)) == len(set(strings))


@HYPOTHESIS_SETTINGS
@given(st.text("ab", max_size=60), st.integers(1, 20))
def test_window_hashes_match_iff_windows_are_equal(letters, width):
    windows = [letters[i : i + width] for i in range(len(letters) - width + 1)]
    hashes = hash_windows(
        hash_strings(pa.array(list(letters), pa.string())), width
    ).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.binary(max_size=2), max_size=30), max_size=8))
def test_memo_returns_correct_values_when_cache_overflows(key_batches):
    memo = Memo(lambda keys: [key * 2 for key in keys], max_entries=16, max_bytes=20)
    for keys in key_batches:
        data, offsets = flatten(pa.array(keys, pa.binary()))
        assert memo(data, offsets[:-1], offsets[1:]).to_pylist() == [
            key * 2 for key in keys
        ]


def test_memo_computes_each_word_once():
    computed_keys = []
    memo = Memo(lambda keys: computed_keys.extend(keys) or keys)
    for text in ("a b a", "b c c"):
        Words.of(pa.array([text])).mapped(memo)
    assert sorted(computed_keys) == [b"a", b"b", b"c"]


def test_split_by_size_respects_item_boundaries():
    assert list(split_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(split_by_size(np.array([], np.int64), 10)) == []
