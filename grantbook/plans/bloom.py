"""Prefilter large tables by key at scan time to avoid shuffling unmatched rows.

Spark only injects runtime filters when the keys fit in a few megabytes and come from a filtered
scan. These filters work for any keys and use only standard aggregations and joins.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.plans.joins import build_agg_columns

# Maximum number of ids or id pairs to broadcast directly (tens of megabytes at most).
MAX_BROADCAST_KEYS = 500_000

# Each Bloom filter block is a row of about 100 bytes, which caps a filter at about 100 MB.
MAX_BLOCKS = 1 << 20

_KEYS_PER_BLOCK = 16
_WORDS_PER_BLOCK = 8


def narrowed(rows: DataFrame, keys: DataFrame, at_most: int) -> DataFrame:
    """Filter ``rows`` to those matching ``keys`` on all key columns, allowing rare false positives.

    ``at_most`` is an upper bound on the key count. ``rows`` is never shuffled, regardless of skew.
    """
    if at_most <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return apply_bloom_filter(rows, keys, at_most)


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, at_most: int) -> DataFrame:
    """Like :func:`narrowed`, using a blocked Bloom filter (Putze, Sanders and Singler, 2007).

    Each key hashes to one block and sets a bit in each of its words. The false positive rate is
    about 1 in 50,000 for up to 16 million keys. More keys saturate the filter but never cause
    false negatives.
    """
    num_blocks = min(max(1, ceil(at_most / _KEYS_PER_BLOCK)), MAX_BLOCKS)
    column_types = dict(rows.dtypes)
    key_expr = ", ".join(
        f"CAST({name} AS {column_types[name]})" for name in keys.columns
    )
    block_expr = f"pmod(hash({key_expr}), {num_blocks})"
    bit_masks = {
        f"_word_{i}": f"shiftleft(1L, int(shiftright(xxhash64({key_expr}), {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }
    word_aggs = build_agg_columns(
        **{word: f"bit_or({mask})" for word, mask in bit_masks.items()}
    )
    bloom_filter = keys.groupBy(F.expr(f"{block_expr} AS _block")).agg(*word_aggs)
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{block_expr} = _block AND {all_bits_set}"),
        "left_semi",
    )
