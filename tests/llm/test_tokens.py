"""Test BPE encoding and token files against the ``tokenizers`` library."""

import hashlib
import unicodedata
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grantbook.llm import bpe, queries, varint
from grantbook.llm.arrays import lengths_to_offsets, flatten, to_list_array
from grantbook.llm.token_files import read_token_files, write_token_files
from grantbook.llm.vocabulary import read_tokenizer
from tests.llm.corpus import make_documents_df, make_random_text, with_edge_case_rows
from tests.support.tables import to_multiset, tuples

FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'.!<0aé😀",
    "'s",
    "'ll",
    "the",
    "aaa",
    "<|endoftext|>",
]
TEXTS = [
    "It's  done.\n\nWe'll <|endoftext|> go",
    "=" * 999,
    "ab" * 20_000,
    make_random_text(1, 30_000),
]
ROWS = with_edge_case_rows(TEXTS)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return bpe.Codec(read_tokenizer())


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
    )
)
def test_edge_case_encoding_matches_reference_and_round_trips(codec, tokenizer, texts):
    ids, offsets = codec.encode(pa.array(texts))
    assert to_list_array(ids, offsets).to_pylist() == [
        encode_token_ids(tokenizer, text) for text in texts
    ]
    assert codec.decode(ids, offsets) == texts


def test_tokenization_matches_reference_across_unicode_versions(codec, tokenizer):
    """Check sampled code points and all letters and digits missing from Python's Unicode database."""
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x110000)])
    is_alphanumeric = regex.compile(r"[\p{L}\p{N}]").match
    texts = [
        f"a{c}'s"
        for c in characters
        if ord(c) % 61 == 0 or is_alphanumeric(c) and unicodedata.category(c) == "Cn"
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert to_list_array(*codec.encode(pa.array(texts))).to_pylist() == expected


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer):
    encoded_df = bpe.encode(make_documents_df(spark, ROWS))
    assert to_multiset(tuples(encoded_df)) == to_multiset(
        (i, encode_token_ids(tokenizer, text)) for i, text in ROWS
    )
    assert to_multiset(tuples(bpe.decode(encoded_df))) == to_multiset(
        (i, text or "") for i, text in ROWS
    )


def test_decode_handles_invalid_token_ids(spark, tokenizer):
    partial_emoji_ids = encode_token_ids(tokenizer, "😀")[:1]
    rows = [(1, partial_emoji_ids), (2, None), (3, [64, None, 10**6, -5, 50256])]
    decoded_df = bpe.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    assert sorted(tuples(decoded_df)) == [(1, "�"), (2, ""), (3, "a<|endoftext|>")]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(read_tokenizer(str(tokenizer_dir / "word_bpe_49k.json")))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 255, 256, 2**16, 2**24 - 1, 2**24, 2**32 - 1]))
    )
)
def test_varint_round_trip(sequences):
    values = sum(sequences, [])
    lengths = np.array(list(map(len, sequences)), np.int64)
    control, data = varint.encode(
        np.array(values, np.uint32), lengths_to_offsets(lengths)
    )
    assert (
        varint.decode(flatten(control)[0], flatten(data)[0], lengths).tolist() == values
    )


def test_varint_layout():
    control, data = varint.encode(np.array([1, 0x0302, 0x060504]), np.array([0, 3]))
    assert control.to_pylist() == [bytes([0b00_10_01_00])]
    assert data.to_pylist() == [bytes([1, 2, 3, 4, 5, 6, 0])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_contain_all_rows_in_doc_id_order(
    spark, tokenizer_dir, tmp_path, name
):
    tokenizer_path = str(tokenizer_dir / name)
    output_dir = tmp_path / "the tokens"
    rows = ROWS + [(2**62 - i, make_random_text(i, 100)) for i in range(300)]
    write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        70_000,
        tokenizer_path,
        file_tokens=5000,
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    ids = [
        np.array([*encode_token_ids(reference_tokenizer, text), 70_000], "<u4")
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (i, offset, len(tokens), tokens.tobytes())
        for (i, _), offset, tokens in zip(rows, offsets, ids)
    ]
    assert to_multiset(tuples(read_token_files(spark, str(output_dir)))) == to_multiset(
        expected
    )

    assert len(list(output_dir.glob("tokens-*.bin"))) > 8
    counts = np.bincount(np.concatenate(ids))[
        np.fromfile(output_dir / "ranks.bin", "<u4")
    ]
    assert counts.tolist() == sorted(counts, reverse=True)
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), str(output_dir), 2)


def test_frequency_ties_are_ranked_by_token_id(spark, tokenizer, tmp_path):
    letters = "zqqmab"
    output_dir = tmp_path / "tokens"
    write_token_files(
        make_documents_df(spark, list(enumerate(letters))), str(output_dir), 2
    )
    expected = [2, *(tokenizer.token_to_id(letter) for letter in "qabmz")]
    assert np.fromfile(output_dir / "ranks.bin", "<u4").tolist() == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path / "tokens"), 2)
    assert tuples(read_token_files(spark, str(tmp_path / "tokens"))) == []
    assert tuples(bpe.round_trip(make_documents_df(spark, []))) == []


def test_queries_return_token_id_checksums(spark, tokenizer, tmp_path):
    make_documents_df(spark, [(7, TEXTS[0]), (3, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    ids = encode_token_ids(tokenizer, TEXTS[0])
    assert sorted(tuples(queries.bpe_round_trip(spark, str(tmp_path)))) == [
        (3, 0, sha256(""), sha256("")),
        (7, len(ids), sha256(",".join(map(str, ids))), sha256(TEXTS[0])),
    ]
    assert sorted(tuples(queries.export_tokens(spark, str(tmp_path)))) == [
        (3, 0, 1, zlib.crc32(bytes([2, 0, 0, 0]))),
        (7, 1, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4"))),
    ]
