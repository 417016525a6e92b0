"""Build each document's set of word shingles, ordered by ascending corpus frequency.

Documents are hash-partitioned into parts of a few megabytes. Each part counts its shingles locally
and packs the counts by hash range for global aggregation. Totals for shingles found in multiple
documents are then sent back to the parts that contain them. Each shingle is therefore shuffled once
per part regardless of its frequency, without document ids, and no frequency table is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from grantbook.llm.arrays import (
    pack_binary_array,
    lengths_to_offsets,
    to_list_array,
    run_start_mask,
    unpack_binary_array,
)
from grantbook.llm.frames import select_texts
from grantbook.llm.hashing import hash_windows
from grantbook.llm.tasks import arrow_schema, iter_chunks, configure_executors
from grantbook.llm.words import Words

# Session config for the bytes of text per part. A worker needs about 20 times that in memory.
# Larger parts produce fewer, larger shuffle records, which pays off above roughly a terabyte.
PART_BYTES_CONF = "spark.grantbook.shinglePartBytes"

# Signature length in 64-bit words, enough to distinguish sets of up to about 2,000 shingles.
SIGNATURE_WORDS = 16

_COUNTS_SCHEMA = "bucket int, part int, keys binary, counts binary"
_SUMS_SCHEMA = "part int, entries binary"
_SETS_SCHEMA = "doc_id long, size long, digest binary, commonness double, shared array<long>, bits array<long>"

# A level is a log-scaled frequency quantized to one byte.
_LEVELS_PER_DOUBLING = 6
_LEVEL_BITS = 8
_KEY_BITS = 32
_MAX_PARTS = 2 ** (64 - _KEY_BITS - _LEVEL_BITS) - 1


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``(doc_id, size, digest, commonness, shared, bits)`` for each row's shingle set.

    Shingles unique to one row sort first and cannot match, so ``shared`` lists only the others, as
    ascending tokens with the frequency level in the high bits and a hash in the low 55 bits. Equal
    sets have equal digests, and ``commonness`` is a set's mean level. A set that shares less than
    ``percent`` of its shingles cannot reach that similarity threshold and gets a null ``digest``.
    Every other set gets a signature, ``bits``, in which each shingle toggles one bit.
    """
    configure_executors(docs.sparkSession)
    texts_df = select_texts(docs)
    total_bytes = texts_df.selectExpr(
        "coalesce(sum(octet_length(text) + 16), 1)"
    ).first()[0]
    part_bytes = int(docs.sparkSession.conf.get(PART_BYTES_CONF, str(8 << 20)))
    n_parts = min(math.ceil(total_bytes / part_bytes), _MAX_PARTS)
    part = F.expr(f"int(pmod(xxhash64(doc_id, octet_length(text)), {n_parts}))")
    by_part = texts_df.withColumn("part", part).repartition("part").groupBy("part")

    count_shingles = partial(_count_part, width, n_parts, arrow_schema(_COUNTS_SCHEMA))
    sum_counts = partial(_sum_bucket, arrow_schema(_SUMS_SCHEMA))
    order_shingles = partial(
        _order_part, width, n_parts, percent, arrow_schema(_SETS_SCHEMA)
    )
    counts_df = by_part.applyInArrow(
        lambda table: count_shingles(table), _COUNTS_SCHEMA
    )
    sums_df = counts_df.groupBy("bucket").applyInArrow(
        lambda table: sum_counts(table), _SUMS_SCHEMA
    )
    return by_part.cogroup(sums_df.groupBy("part")).applyInArrow(
        lambda left, right: order_shingles(left, right), _SETS_SCHEMA
    )


def _count_part(
    width: int, buckets: int, schema: pa.Schema, part: pa.Table
) -> pa.Table:
    slots = _slots(np.concatenate(list(_hash_shingle_sets(part, width))), buckets)
    slots, counts = np.unique(slots, return_counts=True)
    bucket_starts = np.flatnonzero(run_start_mask(slots >> _KEY_BITS))
    offsets = np.append(bucket_starts, len(slots))
    packed = [
        pack_binary_array(values.astype(np.uint32), offsets)
        for values in (slots, counts)
    ]
    part_ids = np.full(len(bucket_starts), part["part"][0].as_py())
    return pa.table(
        [slots[bucket_starts] >> _KEY_BITS, part_ids, *packed], schema=schema
    )


def _sum_bucket(schema: pa.Schema, asked: pa.Table) -> pa.Table:
    """Sum a bucket's counts and return each part's slots and levels for totals of at least two."""
    keys, offsets = unpack_binary_array(asked["keys"].combine_chunks(), np.uint32)
    counts, _ = unpack_binary_array(asked["counts"].combine_chunks(), np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    frequencies = np.bincount(key_indices, counts)[key_indices]
    is_shared = frequencies > 1
    slots = np.uint64(asked["bucket"][0].as_py() << _KEY_BITS) | keys[is_shared]
    levels = (_LEVELS_PER_DOUBLING * np.log2(frequencies[is_shared])).astype(np.uint64)
    entries = pack_binary_array(
        slots << _LEVEL_BITS | levels, lengths_to_offsets(is_shared)[offsets]
    )
    return pa.table([asked["part"], entries], schema=schema)


def _order_part(
    width: int,
    buckets: int,
    percent: int,
    schema: pa.Schema,
    part: pa.Table,
    sums: pa.Table,
) -> pa.Table:
    entries, _ = unpack_binary_array(sums["entries"].combine_chunks(), np.uint64)
    entries = np.append(np.sort(entries), ~np.uint64(0))
    sizes = []
    digests = []
    mean_levels = []
    tokens = [np.zeros(0, np.uint64)]
    signatures = []
    for shingles in _hash_shingle_sets(part, width):
        lookup_keys = _slots(shingles, buckets) << _LEVEL_BITS
        levels = entries[np.searchsorted(entries, lookup_keys)] - lookup_keys
        shared = levels < 2**_LEVEL_BITS
        can_match = 0 < percent * len(shingles) <= 100 * np.count_nonzero(shared)
        levels = levels[shared & can_match]
        shared_shingles = shingles[shared & can_match]
        sizes.append(len(shingles))
        digests.append(xxh3_128_digest(shingles) if can_match else None)
        signatures.append(signature(shingles) if can_match else None)
        mean_levels.append(levels.sum() / max(len(shingles), 1))
        tokens.append(
            np.sort(levels << (63 - _LEVEL_BITS) | shared_shingles >> (_LEVEL_BITS + 1))
        )
    shared = to_list_array(
        np.concatenate(tokens).view(np.int64),
        lengths_to_offsets(list(map(len, tokens[1:]))),
    )
    return pa.table(
        [part["doc_id"], sizes, digests, mean_levels, shared, signatures], schema=schema
    )


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the parity bitmap of a shingle set.

    The Hamming distance of two signatures is at most the size of the sets' symmetric difference.
    """
    width = 64 * SIGNATURE_WORDS
    flip_counts = np.bincount((shingles % width).astype(np.intp), minlength=width)
    return np.packbits(flip_counts & 1).view(np.int64)


def _hash_shingle_sets(table: pa.Table, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each row's shingles."""
    for chunk in iter_chunks(table.to_batches()):
        words = Words.of(pc.ascii_lower(chunk["text"]))
        hashes = words.hashes()
        shingles = hash_windows(hashes, width)
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= width:
                sorted_shingles = np.sort(shingles[start : end - width + 1])
                yield sorted_shingles[run_start_mask(sorted_shingles)]
            else:
                yield np.array(
                    [xxh3_64_intdigest(hashes[start:end])] * (end > start), np.uint64
                )


def _slots(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Map shingles to counter slots, with the bucket in the high bits and a key in the low 32.

    A bucket holds about a million keys at any scale. Rare slot collisions inflate a shingle's
    frequency, but do so consistently across documents, so the join remains exact.
    """
    return (shingles >> _KEY_BITS) % buckets << _KEY_BITS | shingles & (
        2**_KEY_BITS - 1
    )
