"""Detect benchmark contamination in training documents with SimHash, entirely in Spark SQL.

1. Each benchmark passage is assigned the largest of ``WINDOW_SIZES`` that fits. Passage windows
   are fingerprinted at every offset and document windows at a stride of a quarter window, so a
   copy always contains a window that is fingerprinted on both sides.
2. Fingerprints are split into ``BLOCKS`` blocks. Two within Hamming distance ``radius`` differ by
   at most ``radius // BLOCKS`` bits in some block, so an equi-join on an index of the benchmark's
   blocks and their bit-flip variants finds all such pairs (Norouzi, Punjani and Fleet, 2012).
3. Candidates are verified against the actual text by weighted containment: the weighted fraction
   of the passage's shingles that appear in the surrounding span of the document.

Items often share an instruction or a template. An item's *distinctive* shingles (``is_own``) are
those that occur in the fewest items. Only the part of a passage that contains them is indexed, and
a match must contain them.

Documents are streamed through a broadcast join with the index, so only candidates are shuffled.
"""

from __future__ import annotations

import math
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.llm.frames import let, positions, settled, shingles, select_texts
from grantbook.plans.joins import build_agg_columns, lookup, union_all
from grantbook.plans.lineage import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
BLOCKS = 5

# Minimum word count for a line of an item, such as its question, to also be matched separately.
MIN_LINE_WORDS = 10
# Longer items are split into evenly sized passages. A match on any of them flags the item.
MAX_PASSAGE_WORDS = 64
# A passage is kept if it has at least this many distinctive shingles, or the most within its item.
MIN_DISTINCTIVE_SHINGLES = 6

# Window sizes in word bigrams. They are odd to avoid tied votes, and the last must be 2**n - 1.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 21, 31)

# Approximate broadcast limits for one pass over the documents.
# An index entry takes 8 bytes and a window about 100 bytes.
MAX_INDEX_ENTRIES = 12_000_000
MAX_WINDOWS = 200_000

_BLOCK_BITS = math.ceil(64 / BLOCKS)
# Extra words on each side of a candidate, to allow for insertions in an edited copy.
_MARGIN = 8

# Scripts without spaces: Thai and Lao, Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"
_WORD = (
    rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, radius: int = 9
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, similarity)`` for every row of ``docs``.

    ``item_id`` and ``similarity`` describe the best match, with ties broken by the smallest id, and
    are null and 0 for a clean document. Rows with the same ``doc_id`` get the same result. Rows
    with a null ``doc_id`` cannot be reported and are treated as clean.
    """
    best_matches = (
        find_benchmark_matches(docs, benchmark, threshold, radius)
        .groupBy("doc_id")
        .agg(
            *build_agg_columns(
                n_items="count(*)",
                item_id="min_by(item_id, struct(-similarity, item_id))",
                similarity="max(similarity)",
            )
        )
    )
    return lookup(
        select_texts(docs).select("doc_id"), best_matches, "doc_id"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(similarity, 0) AS similarity",
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, radius: int = 9
) -> DataFrame:
    """Return ``(doc_id, item_id, similarity)`` for each ``(item_id, text)`` item in a document.

    Words are lowercased runs of letters and digits, or single letters in scripts without spaces.
    Shingles are weighted by inverse item frequency, and a shared template alone does not match.
    An item under five words is a single shingle, and one that is null or has no words never
    matches. Verbatim copies are always found, and edited copies if a window stays within ``radius``
    bits. Each document, however long, is scanned by a single task in linear time.
    """
    passages = materialize(
        _select_distinctive_passages(materialize(_split_passages(benchmark)), benchmark)
    )
    offsets = F.expr("explode(sequence(own_start, own_end - size - 1))")
    windows = _with_word_simhash(
        _with_features(passages).withColumn("offset", offsets), "offset"
    )
    windows, metrics = materialize_with_metrics(
        windows.select("size", "fingerprint", "passage", "offset", "length"),
        total="count(*)",
        sizes="collect_set(size)",
    )
    probes = _build_probes(docs, sorted(metrics["sizes"]) or WINDOW_SIZES[-1:])
    windows_per_pass = min(
        MAX_WINDOWS, MAX_INDEX_ENTRIES / (BLOCKS * len(_bit_flip_masks(radius)))
    )
    n_passes = max(1, math.ceil(metrics["total"] / windows_per_pass))
    shards = (
        windows.where(f"pmod(xxhash64(passage), {n_passes}) = {i}")
        for i in range(n_passes)
    )
    # Materialize each pass before starting the next, so only one shard is broadcast at a time.
    matches = union_all(
        settled(
            _verify_candidates(_candidates(probes, shard, radius), passages, threshold)
        )
        for shard in shards
    )
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity")
    )


def with_simhash(windows: DataFrame, start_col: str) -> DataFrame:
    """Add the SimHash ``fingerprint`` of ``size`` hashes in ``features``, from ``start_col`` on.

    Each bit is the majority vote of the hashes' bits. All 64 positions are counted in parallel by
    full adders, which reduce three operands of equal weight to a sum of that weight and a carry of
    twice the weight. Windows are padded with pairs of opposite votes, so the majority is always
    the most significant bit of the count.
    """
    columns = windows.columns
    df = windows.selectExpr("*", f"slice(features, {start_col} + 1, size) AS _votes")
    digits = [
        [f"coalesce(get(_votes, {i}), {-(i % 2)}L)" for i in range(WINDOW_SIZES[-1])]
    ]
    digits += [[] for _ in range(WINDOW_SIZES[-1].bit_length() - 1)]
    aliases = (f"_sum_{i}" for i in count())
    while not digits[-1]:
        aliased = [{next(aliases): expr for expr in exprs} for exprs in digits]
        df = df.selectExpr(
            *columns, *(f"{v} AS {n}" for d in aliased for n, v in d.items())
        )
        digits = [[] for _ in aliased]
        for weight, operands in enumerate(map(list, aliased)):
            while len(operands) >= 3:
                a, b, c, *operands = operands
                digits[weight].append(f"{a} ^ {b} ^ {c}")
                digits[weight + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
            digits[weight] += operands
    return df.selectExpr(*columns, f"{digits[-1][0]} AS fingerprint")


def build_hamming_index(windows: DataFrame, radius: int) -> DataFrame:
    """Build a ``(key, bucket)`` index for Hamming distance search.

    Looking up a probe's block keys finds all fingerprints within ``radius``. Each bucket is a
    single array of distinct fingerprints, which is compact and is scanned sequentially.
    """
    return (
        with_block_keys(windows)
        .withColumn("flip", F.explode(F.lit(_bit_flip_masks(radius))))
        .groupBy(F.expr("key ^ flip").alias("key"))
        .agg(F.collect_set("fingerprint").alias("bucket"))
    )


def with_block_keys(windows: DataFrame) -> DataFrame:
    """Explode each ``fingerprint`` into one row per block.

    The join ``key`` packs the window size, the block number and the block's bits.
    """
    keys = (
        f"shiftleft((size div 2) * {BLOCKS} + {block}, {_BLOCK_BITS})"
        f" | (shiftrightunsigned(fingerprint, {block * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1})"
        for block in range(BLOCKS)
    )
    return windows.withColumn("key", F.explode(F.array(*map(F.expr, keys))))


def _split_passages(benchmark: DataFrame) -> DataFrame:
    """Split benchmark items into passages, returning ``(item_id, item, words, passage)``.

    ``item`` is a content hash that distinguishes different texts with the same ``item_id``.
    """
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    items = items.withColumn("item", F.xxhash64(_words("text")))
    unique_lines = (
        items.withColumn("line", F.explode(F.split("text", "\n")))
        .groupBy(_words("line").alias("words"))
        .agg(
            *build_agg_columns(
                item_id="min(item_id)", item="min(item)", last="max(item)"
            )
        )
        .where(f"item = last AND size(words) >= {MIN_LINE_WORDS}")
    )
    full_items = items.select("item_id", "item", _words("text").alias("words"))
    start = "piece * size(words) div pieces"
    end = "(piece + 1) * size(words) div pieces"
    slice_expr = f"slice(words, int({start}) + 1, int({end} - {start})) AS words"
    return (
        full_items.unionByName(unique_lines.drop("last"))
        .withColumn("pieces", F.expr(f"ceil(size(words) / {MAX_PASSAGE_WORDS})"))
        .withColumn("piece", F.explode(positions(F.col("pieces"))))
        .selectExpr("item_id", "item", slice_expr)
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS passage")
    )


def _select_distinctive_passages(
    passages: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Select the passages that identify an item, with their weighted shingles in ``sought``.

    The distinctive shingles span words ``own_start`` to ``own_end`` (exclusive), and the length of
    that span determines the window ``size``.
    """
    shingle_counts = (
        benchmark.select(_words(F.col("text").cast("string")).alias("words"))
        .distinct()
        .select(F.explode(F.array_distinct(_shingles("words"))).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    passage_shingles = passages.select(
        "passage", "item", F.posexplode(_shingles("words"))
    )
    passage_aggs = build_agg_columns(
        sought="sort_array(collect_set(struct(shingle, 1 / count AS weight, is_own)))",
        n_own="count_if(is_own)",
        own_start="min(IF(is_own, pos, NULL))",
        own_end=f"max(IF(is_own, pos, NULL)) + {SHINGLE_WORDS}",
    )
    size_cases = " ".join(
        f"WHEN own_end - own_start >= {size + _stride(size)} THEN {size}"
        for size in reversed(WINDOW_SIZES)
    )
    return (
        lookup(
            passage_shingles.withColumnRenamed("col", "shingle"),
            shingle_counts,
            "shingle",
        )
        .selectExpr("*", "count = min(count) OVER (PARTITION BY item) AS is_own")
        .groupBy("item", "passage")
        .agg(*passage_aggs)
        .selectExpr("*", "max(n_own) OVER (PARTITION BY item) AS most")
        .where(f"n_own >= least(most, {MIN_DISTINCTIVE_SHINGLES})")
        .join(passages, ["item", "passage"])
        .withColumns(
            {"length": F.size("words"), "own_end": F.least("own_end", F.size("words"))}
        )
        .withColumn("size", F.expr(f"CASE {size_cases} ELSE 0 END"))
    )


def _build_probes(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Compute the block keys of all document windows.

    Whole-stage codegen passes ``words`` through without copying it.
    """
    window_specs = ", ".join(
        f"struct({size} AS size, {_stride(size)} AS stride)" for size in sizes
    )
    starts = positions(F.expr("size(features) - size + 1"), F.col("stride"))
    windows = (
        _with_features(
            select_texts(docs).select("doc_id", _words("text").alias("words"))
        )
        .selectExpr("*", f"inline(array({window_specs}))")
        .withColumn("start", F.explode(starts))
    )
    return with_block_keys(_with_word_simhash(windows, "start"))


def _candidates(probes: DataFrame, windows: DataFrame, radius: int) -> DataFrame:
    """Return ``(doc_id, passage, words)`` for probes within ``radius`` of any of the ``windows``.

    ``words`` is the span of the document around the probe.
    """
    span_expr = f"slice(words, greatest(start - offset - {_MARGIN}, 0) + 1, length + {2 * _MARGIN})"
    return (
        probes.join(F.broadcast(build_hamming_index(windows, radius)), "key")
        .withColumn("sought", F.explode("bucket"))
        .where(f"bit_count(fingerprint ^ sought) <= {radius}")
        .join(
            F.broadcast(windows.withColumnRenamed("fingerprint", "sought")),
            ["size", "sought"],
        )
        .selectExpr("doc_id", "passage", f"{span_expr} AS words")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, passages: DataFrame, threshold: float
) -> DataFrame:
    def containment_sql(weight: str) -> str:
        sum_sql = "aggregate(sought, 0D, (sum, s) -> sum + {})".format
        return f"round({sum_sql(f'IF(contains(held, s.shingle), {weight}, 0)')} / {sum_sql(weight)}, 9)"

    return (
        lookup(
            candidates,
            passages.select("passage", "item_id", "sought"),
            "passage",
            "inner",
        )
        .withColumn(
            "held", F.explode(F.array(_pad_with_spaces(F.array_join("words", " "))))
        )
        .where(F.expr(containment_sql("int(s.is_own)")) >= threshold / 2)
        .groupBy("doc_id", "item_id")
        .agg(F.expr(f"max({containment_sql('s.weight')}) AS similarity"))
        .where(F.col("similarity") >= threshold)
    )


def _with_word_simhash(windows: DataFrame, start_col: str) -> DataFrame:
    """Apply :func:`with_simhash`, falling back to a single word's hash for windows of size 0."""
    fingerprint = F.expr(
        f"IF(size = 0, xxhash64(get(words, {start_col})), fingerprint)"
    )
    return with_simhash(windows, start_col).withColumn("fingerprint", fingerprint)


def _shingles(words: str) -> Column:
    """Return the space-padded shingles of ``words``. Too few words form one shorter shingle."""
    ngrams = F.when(
        F.size(words) >= SHINGLE_WORDS, shingles(F.col(words), SHINGLE_WORDS)
    )
    return F.transform(
        ngrams.when(F.size(words) > 0, F.array(F.array_join(words, " "))),
        _pad_with_spaces,
    )


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _with_features(rows: DataFrame) -> DataFrame:
    """Add a ``features`` column with the hash of each bigram in ``words``.

    With unigrams, the most frequent words would make all windows in a language look similar.
    """
    bigram_hashes = let(
        F.col("words"),
        lambda words: F.transform(
            positions(F.size(words) - 1), lambda i: F.xxhash64(words[i], words[i + 1])
        ),
    )
    return rows.withColumn("features", bigram_hashes)


def _bit_flip_masks(radius: int) -> list[int]:
    """Return all possible XOR masks for the closest block of two fingerprints within ``radius``."""
    return [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    ]


def _stride(size: int) -> int:
    return max(1, (size + 1) // 4)
