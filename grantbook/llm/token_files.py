"""Compact binary files of token ids, in document order, for use as training input.

Token ids are replaced by their frequency rank in the corpus, so that the 256 most frequent take one
byte, and encoded with :mod:`grantbook.llm.varint`. Directory layout::

    ranks.bin                  the token id of each rank, as uint32
    tokens-000003-00000.bin    documents by ascending id; file names sort in the same order
    index/                     Parquet: file, n_docs, n_tokens and start (global token offset)

A token file contains the 8 bytes of ``MAGIC``; the document count as int64; each document's id,
token count and data size as int64; then all control bytes; then all data bytes. Integers are
little-endian. The index is written last, so a directory without one is incomplete.
"""

from __future__ import annotations

import json
import math
import uuid
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grantbook.files import Location
from grantbook.llm import varint
from grantbook.llm.arrays import (
    to_bytes_list,
    pack_binary_array,
    lengths_to_offsets,
    flatten,
    split_by_size,
    unpack_binary_array,
)
from grantbook.llm.frames import select_texts
from grantbook.llm.tasks import CHUNK_BYTES, Columns, map_batches, map_chunks
from grantbook.llm.vocabulary import (
    ID_TYPE,
    WordwiseEncoder,
    is_plain_byte_level,
    read_tokenizer,
)
from grantbook.plans.lineage import materialize, scratch_scope
from grantbook.plans.ordering import with_running_values

MAGIC = b"GBTOKEN1"

_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("data_size", "<i8")])
_NO_DOC_ID = np.iinfo(np.int64).min
_ENCODED_SCHEMA = "part int, doc_id long, n_tokens long, control binary, data binary"
_FILES_SCHEMA = "file string, n_docs long, n_tokens long"


@scratch_scope()
def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    file_tokens: int = 16_000_000,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to ``folder``, which must not exist.

    An empty text produces only ``end_id``. Rows with a null ``doc_id`` come first. Rows with the
    same ``doc_id`` are all written, in an order determined by their token ids. Each file holds
    about ``file_tokens`` tokens, and documents never span files. Executors must be able to access
    ``folder`` through ``pyarrow.fs``.

    Texts are tokenized once, into a scratch table. Only the varint-encoded ranks are shuffled.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if target.exists():
        raise FileExistsError(f"{target.uri} already exists")
    texts = select_texts(docs)
    encoder = _Encoder(read_tokenizer(tokenizer_file), end_id)
    tokenized_df = _encode_texts(texts, encoder)
    id_type = encoder.id_type
    ranked_ids, total_tokens = _ids_by_frequency(tokenized_df, id_type)
    (target / "ranks.bin").create(ranked_ids.tobytes())

    id_to_rank = np.zeros(ranked_ids.max(initial=0) + 1, ID_TYPE)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _range_boundaries(
        tokenized_df, min(max_partitions, math.ceil(total_tokens / file_tokens))
    )

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        doc_ids = chunk["doc_id"].fill_null(_NO_DOC_ID).to_numpy()
        ids, offsets = unpack_binary_array(chunk["ids"], id_type)
        encoded = varint.encode(id_to_rank.take(ids), offsets)
        return [
            np.searchsorted(boundaries, doc_ids),
            doc_ids,
            np.diff(offsets),
            *encoded,
        ]

    sorted_df = (
        map_chunks(tokenized_df, encode_chunk, _ENCODED_SCHEMA, by="ids")
        .repartitionById(len(boundaries) + 1, "part")
        .sortWithinPartitions("doc_id", "n_tokens", "control", "data")
    )
    files_df = map_batches(
        sorted_df, partial(_write_range, target.uri, file_tokens), _FILES_SCHEMA
    )
    index = with_running_values(files_df, [], ["file"], totals={"end": "n_tokens"})
    index = index.selectExpr("file", "n_docs", "n_tokens", "end - n_tokens AS start")
    index.write.parquet((target / "index").uri)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in ``folder`` as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token count of all preceding documents. ``ids`` holds little-endian uint32.
    """
    source = Location(spark, folder)
    index = spark.read.schema(f"{_FILES_SCHEMA}, start long").parquet(
        (source / "index").uri
    )
    num_partitions = min(
        index.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_batches(
        index.repartition(max(num_partitions, 1)),
        partial(_read_files, source.uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class _Encoder:
    """Encodes text with the ``tokenizers`` library, word by word when that gives the same ids."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._json, self._end_id = tokenizer_json, end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.id_type = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )
        config = json.loads(tokenizer_json)
        word_encoder = WordwiseEncoder(config, self._encode_each)
        self._encode = (
            word_encoder if is_plain_byte_level(config) else self._encode_whole
        )

    def __reduce__(self) -> tuple[type[_Encoder], tuple[str, int]]:
        return _Encoder, (self._json, self._end_id)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids followed by the end id, packed as ``id_type`` bytes."""
        ids, offsets = self._encode(texts)
        terminated_ids = np.insert(ids.astype(self.id_type), offsets[1:], self._end_id)
        return pack_binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return unpack_binary_array(
            pa.array(self._encode_each(to_bytes_list(texts))), ID_TYPE
        )

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        encode = self._tokenizer.encode
        encodings = (
            encode(t.decode(errors="replace"), add_special_tokens=False) for t in texts
        )
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _encode_texts(texts: DataFrame, encoder: _Encoder) -> DataFrame:
    broadcast_encoder = texts.sparkSession.sparkContext.broadcast(encoder)
    tokenized_df = map_chunks(
        texts,
        lambda chunk: [chunk["doc_id"], broadcast_encoder.value.encode(chunk["text"])],
        "doc_id long, ids binary",
    )
    return materialize(tokenized_df, compression="zstd")


def _ids_by_frequency(
    tokenized_df: DataFrame, id_type: np.dtype
) -> tuple[np.ndarray, int]:
    """Return the distinct ids by descending frequency (ties by id), and the total token count."""

    def count_tokens(chunk: pa.RecordBatch) -> Columns:
        counts = np.bincount(unpack_binary_array(chunk["ids"], id_type)[0])
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_chunks(tokenized_df, count_tokens, "id long, n long", by="ids")
    # Safe to collect: at most one row per vocabulary entry.
    totals = partial_counts.groupBy("id").sum("n").toArrow()
    ids, counts = (column.to_numpy() for column in totals.columns)
    return ids[np.lexsort((ids, -counts))].astype(ID_TYPE), int(counts.sum())


def _range_boundaries(df: DataFrame, num_partitions: int) -> np.ndarray:
    """Return ``doc_id`` boundaries that split the documents into evenly sized range partitions.

    The boundaries are computed once, so a retried task receives the same rows.
    """
    if num_partitions <= 1:
        return np.zeros(0, np.int64)
    quantiles = [i / num_partitions for i in range(1, num_partitions)]
    boundaries = df.agg(
        F.percentile_approx("doc_id", quantiles, max(10_000, 10 * num_partitions))
    ).first()[0]
    return np.array(sorted(set(boundaries or [])), np.int64)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI for PyArrow. Hadoop URIs are unescaped and use ``s3a://`` for S3."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _write_range(
    folder: str, file_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Write one sorted range partition and yield a metadata row for each file.

    Each file is written to a temporary path and then renamed. Retries are idempotent: they write
    the same bytes under the same name.
    """
    fs, path = _resolve_file_system(folder)
    for file_number, slices in groupby(
        _split_by_file(batches, file_tokens), itemgetter(0)
    ):
        rows = pa.concat_batches([batch for _, batch in slices])
        (control, _), (data, data_offsets) = flatten(rows["control"]), flatten(
            rows["data"]
        )
        fields = [
            rows["doc_id"].to_numpy(),
            rows["n_tokens"].to_numpy(),
            np.diff(data_offsets),
        ]
        entries = np.rec.fromarrays(fields, dtype=_ENTRY_DTYPE)
        file_name = f"tokens-{rows['part'][0].as_py():06d}-{file_number:05d}.bin"
        temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(MAGIC + len(rows).to_bytes(8, "little") + entries.tobytes())
            stream.write(control)
            stream.write(data)
        fs.move(temp_path, f"{path}/{file_name}")
        yield [[file_name], [len(rows)], [entries["n_tokens"].sum()]]


def _split_by_file(
    batches: Iterator[pa.RecordBatch], file_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(file number, batch slice)``, assigning documents by their starting token offset."""
    tokens_seen = 0
    for batch in batches:
        offsets = tokens_seen + lengths_to_offsets(batch["n_tokens"].to_numpy())
        file_numbers = offsets[:-1] // file_tokens
        tokens_seen = offsets[-1]
        for file_number in sorted(set(file_numbers.tolist())):
            yield file_number, batch.filter(file_numbers == file_number)


def _read_files(folder: str, index: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    fs, path = _resolve_file_system(folder)
    with fs.open_input_file(f"{path}/ranks.bin") as stream:
        ranked_ids = np.frombuffer(stream.read(), ID_TYPE)
    for entry in (row for batch in index for row in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as stream:
            yield from _read_file(stream, ranked_ids, entry["start"])


def _read_file(
    stream: pa.NativeFile, ranked_ids: np.ndarray, start: int
) -> Iterator[Columns]:
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    n_docs = int.from_bytes(stream.read(8), "little")
    entries = np.frombuffer(stream.read(n_docs * _ENTRY_DTYPE.itemsize), _ENTRY_DTYPE)
    doc_ids, counts, data_sizes = (
        np.ascontiguousarray(entries[name]) for name in _ENTRY_DTYPE.names
    )
    starts = start + lengths_to_offsets(counts)
    control_offsets = lengths_to_offsets(varint.control_sizes(counts))
    control = np.frombuffer(stream.read(control_offsets[-1]), np.uint8)
    for lo, hi in split_by_size(counts, CHUNK_BYTES // ID_TYPE.itemsize):
        data = np.frombuffer(stream.read(data_sizes[lo:hi].sum()), np.uint8)
        ranks = varint.decode(
            control[control_offsets[lo] : control_offsets[hi]], data, counts[lo:hi]
        )
        ids = pack_binary_array(ranked_ids[ranks], lengths_to_offsets(counts[lo:hi]))
        nullable_doc_ids = pa.array(doc_ids[lo:hi], mask=doc_ids[lo:hi] == _NO_DOC_ID)
        yield [nullable_doc_ids, starts[lo:hi], counts[lo:hi], ids]
