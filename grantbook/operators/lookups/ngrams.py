"""Multi-pattern text search using an inverted-index join on n-grams.

A matching text contains every n-gram of the pattern's literal. It is therefore enough to join the
texts' n-grams to each pattern's rarest n-gram and verify only those candidate positions. This costs
three scans of the texts plus one comparison per candidate, instead of a text-pattern cross join.

N-gram sizes and positions are measured in bytes. Bytes allow random access, and UTF-8 guarantees
that a byte match is also a character match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.plans.bloom import apply_bloom_filter, narrowed
from grantbook.plans.joins import lookup
from grantbook.plans.lineage import (
    counted,
    materialize_with_metrics,
    ensure_min_partitions,
)

# Each literal uses the largest n-gram size that fits. Every size in use generates one more
# n-gram per byte of text.
NGRAM_SIZES = (8, 4, 2, 1)

# Sampling stride, in bytes, for estimating n-gram frequencies. It affects which candidate
# positions are verified, but not the results.
COUNTING_STRIDE = 17

_PATTERN_COLUMNS = ("literal", "regex")


def find_pattern_matches(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the text and pattern ids of each matching pair. The result may contain duplicates.

    ``texts`` has a ``text`` column. ``patterns`` has a non-empty ``literal`` that every match
    contains, and a ``regex`` that is null for plain substring searches. The remaining columns of
    each DataFrame form its id.
    """
    text_id_cols = texts.drop("text").columns
    pattern_id_cols = patterns.drop(*_PATTERN_COLUMNS).columns
    texts = ensure_min_partitions(
        texts.selectExpr(*text_id_cols, "binary(text) AS bytes")
    )
    patterns = patterns.withColumn("literal", F.expr("binary(literal)"))
    candidates, count = counted(
        find_candidate_positions(texts, patterns).join(patterns, pattern_id_cols)
    )
    is_match = """IF(start IS NULL, regex IS NULL OR regexp_like(string(bytes), regex),
        substring(bytes, start, length(literal)) = literal)"""
    # Pass the text through explode so it is evaluated once per text instead of once per candidate.
    return (
        narrowed(texts, candidates.select(text_id_cols), count)
        .selectExpr(*text_id_cols, "explode(array(bytes)) AS bytes")
        .join(candidates, text_id_cols)
        .where(is_match)
        .select(*text_id_cols, *pattern_id_cols)
    )


def find_candidate_positions(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Find candidate ``start`` positions in ``bytes`` for each ``literal`` using its rarest n-gram.

    Regex patterns, and literals equal to that n-gram, get a single null ``start`` per candidate text.
    """
    text_id_cols = texts.drop("bytes").columns
    pattern_id_cols = patterns.drop(*_PATTERN_COLUMNS).columns
    size_branches = " ".join(
        f"WHEN length(literal) >= {size} THEN {size}" for size in NGRAM_SIZES
    )
    offset_expr = (
        "IF(regex IS NULL AND size < length(literal), position - 1, NULL) AS offset"
    )
    sized_patterns = patterns.selectExpr("*", f"CASE {size_branches} END AS size")
    pattern_ngrams, metrics = materialize_with_metrics(
        _explode_ngrams(sized_patterns, "literal").selectExpr(
            *pattern_id_cols, "gram", offset_expr
        ),
        count="count(*)",
        sizes="collect_set(length(gram))",
    )
    texts = texts.withColumn(
        "size", F.explode(F.lit(sorted(metrics["sizes"])).cast("array<int>"))
    )

    sampled_ngrams = _explode_ngrams(texts, "bytes", COUNTING_STRIDE).select("gram")
    filtered_ngrams = apply_bloom_filter(
        sampled_ngrams, pattern_ngrams.select("gram"), metrics["count"]
    )
    rarest, count = counted(
        lookup(pattern_ngrams, filtered_ngrams.groupBy("gram").count(), "gram")
        .groupBy(*pattern_id_cols)
        .agg(F.expr("min(struct(coalesce(count, 0), gram, offset)) AS rarest"))
        .select(*pattern_id_cols, "rarest.gram", "rarest.offset")
    )
    postings = _explode_ngrams(texts, "bytes").select(*text_id_cols, "position", "gram")
    return (
        apply_bloom_filter(postings, rarest.select("gram"), count)
        .join(rarest, "gram")
        .selectExpr(*text_id_cols, *pattern_id_cols, "position - offset AS start")
        .where("start IS NULL OR start > 0")
        .distinct()
    )


def _explode_ngrams(df: DataFrame, column: str, stride: int = 1) -> DataFrame:
    """Explode ``column`` into one row per ``gram`` of ``size`` bytes, with its ``position``."""
    # Hash the start offset so texts from the same template are sampled at different positions.
    first_pos = f"1 + pmod(hash({column}), {stride})" if stride > 1 else "1"
    last_pos = f"length({column}) - size + 1"
    position_expr = f"explode(sequence({first_pos}, {last_pos}, {stride})) AS position"
    exploded = df.where(f"{first_pos} <= {last_pos}").selectExpr("*", position_expr)
    return exploded.selectExpr("*", f"substring({column}, position, size) AS gram")
