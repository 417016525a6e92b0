"""Quality filtering in pure Spark SQL, with cutoffs calibrated to bound the false rejection rate.

Each rule compares a signal with a nominal limit, and a document's severity is its highest
signal-to-limit ratio. Each stratum, such as a language, rejects documents above a severity cutoff,
which scales all the limits together. The rules and the grid of candidate cutoffs are fixed, so
every labelled document can serve as holdout data.

Cutoffs are calibrated with Learn then Test (Angelopoulos et al., 2021). For each candidate, an
exact binomial test checks the null hypothesis that its false rejection rate exceeds the tolerance.
Rejections are monotonic in the cutoff, so the grid forms a single fixed-sequence test, and a
Bonferroni correction splits the risk across strata. Of the candidates that pass, the one with the
fewest holdout errors is selected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.llm.frames import let, shingles, select_texts
from grantbook.plans.joins import build_agg_columns, lookup
from grantbook.plans.lineage import counted, materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Rule name -> (signal expression, nominal limit).
RULES = {
    "symbols": ("n_symbols / n_words", 0.1),
    "capitals": ("n_capitals / word_chars", 0.25),
    "exclamations": ("n_exclamations / n_words", 0.25),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.5),
    "long_words": ("word_chars / n_words", 12.0),
    "short_words": ("n_words / word_chars", 0.5),
}

# Candidate cutoffs, from 0.25 to 16 times the nominal limits.
CUTOFFS = tuple(2 ** (step / 4) for step in range(-8, 17))

_WORD = r"[^\x20\x09-\x0D]+"


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> DataFrame:
    """Return :func:`compute_quality_signals` output with each row's ``cutoff`` and ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). With probability
    ``1 - risk``, no stratum's cutoff rejects more than ``max_false_rejection`` of its good
    documents that pass the base rules. If no cutoff can be certified, ``cutoff`` is null and only
    the base rules apply. Duplicate rows and rows with a null id are evaluated like any other.
    Each text, however long, is evaluated by one task, with all its words and 5-grams in memory.
    """
    signals = materialize(compute_quality_signals(docs, stratum))
    cutoffs = materialize(certify_cutoffs(signals, labels, max_false_rejection, risk))
    pooled_cutoff = cutoffs.where("stratum IS NULL").agg(F.max("cutoff")).scalar()
    stratum_cutoffs = cutoffs.selectExpr("stratum", "cutoff", "true AS has_own")
    return (
        lookup(signals, stratum_cutoffs, "stratum")
        .withColumn(
            "cutoff", F.when(F.col("has_own"), F.col("cutoff")).otherwise(pooled_cutoff)
        )
        .selectExpr(
            *signals.columns,
            "cutoff",
            "NOT base_failed AND (cutoff IS NULL OR severity <= cutoff) AS kept",
        )
    )


def compute_quality_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute counts, ``base_failed``, ``severity`` and ``worst_rule`` for every row in one scan.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by repeated 5-grams. A text with no
    words has zero for all counts, fails the base rules and has a null severity.
    """
    words, lines = F.col("words"), F.col("lines")
    tokenized = select_texts(
        docs, F.col(stratum).cast("string").alias("stratum")
    ).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(_WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(shingles(words, REPEAT_WINDOW), _count_repeated_words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_exclamations": F.expr(
            "octet_length(text) - octet_length(replace(text, '!'))"
        ),
    }
    ratios = ", ".join(
        f"struct({signal} / {limit}D AS severity, '{name}' AS rule)"
        for name, (signal, limit) in RULES.items()
    )
    return (
        tokenized.select(
            "doc_id", "stratum", *(v.cast("long").alias(k) for k, v in counts.items())
        )
        .selectExpr("*", f"IF(n_words > 0, greatest({ratios}), NULL) AS worst")
        .selectExpr(
            "doc_id",
            *counts,
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
            " AS base_failed",
            "stratum",
            "worst.severity",
            "worst.rule AS worst_rule",
        )
    )


def certify_cutoffs(
    signals: DataFrame, labels: DataFrame, max_false_rejection: float, risk: float
) -> DataFrame:
    """Calibrate a severity cutoff for each stratum.

    Returns ``stratum``, ``n_good``, ``cutoff``, ``good_rejected``, ``bad_kept`` and ``p_value``.

    Strata with too few good documents to ever pass the test are pooled with the null stratum, and
    the guarantee holds for that pool as a whole. Duplicate documents count once, and a document is
    good if any of its labels is good. Null labels are ignored.
    """
    if not (0 < max_false_rejection < 1 and 0 < risk < 0.5):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and risk between 0 and 0.5"
        )
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("max(CAST(quality AS int)) = 1 AS good")
    )
    holdout = (
        signals.where("NOT base_failed")
        .groupBy("doc_id", "stratum")
        .agg(F.max("severity").alias("severity"))
        .join(doc_labels.where("good IS NOT NULL"), "doc_id")
    )
    cutoff_grid = F.array(*map(F.lit, CUTOFFS))
    n_exceeded = F.size(
        F.filter(cutoff_grid, lambda cutoff: F.col("severity") > cutoff)
    )
    histogram = materialize(
        holdout.groupBy("stratum", "good", n_exceeded.alias("exceeded")).count()
    )
    good_counts, n_strata = counted(
        histogram.groupBy("stratum").agg(F.expr("sum(IF(good, count, 0)) AS n_good"))
    )
    alpha = risk / max(n_strata, 1)
    min_good_docs = math.ceil(math.log(alpha) / math.log1p(-max_false_rejection))

    candidates = (
        lookup(histogram, good_counts, "stratum")
        .withColumn("stratum", F.expr(f"IF(n_good >= {min_good_docs}, stratum, NULL)"))
        .select("*", F.posexplode(cutoff_grid).alias("rung", "cutoff"))
        .groupBy("stratum", "cutoff")
        .agg(
            *build_agg_columns(
                n_good="sum(IF(good, count, 0))",
                good_rejected="sum(IF(good AND rung < exceeded, count, 0))",
                bad_kept="sum(IF(NOT good AND rung >= exceeded, count, 0))",
            )
        )
        .withColumn(
            "p_value",
            binomial_tail(F.col("good_rejected"), F.col("n_good"), max_false_rejection),
        )
    )
    # Break ties by preferring the cutoff closest to the nominal limits, then the more lenient one.
    sort_key = "struct(good_rejected + bad_kept, round(abs(log2(cutoff)), 6), -cutoff)"
    best_expr = f"""min_by(
        struct(cutoff, good_rejected, bad_kept, p_value), IF(p_value <= {alpha!r}D, {sort_key}, NULL)
    ) AS best"""
    best_cutoffs = candidates.groupBy("stratum", "n_good").agg(F.expr(best_expr))
    return best_cutoffs.select("stratum", "n_good", "best.*")


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF at ``successes``, or 1 if ``successes`` exceeds the mean.

    Above the mean the CDF exceeds 0.5, which is never significant, so the sum is skipped.
    """
    log_odds = math.log(probability) - math.log1p(-probability)

    def make_state(log_term: Column, prev_total: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), (prev_total + F.exp(log_term)).alias("total")
        )

    def add_term(acc: Column, k: Column) -> Column:
        return make_state(
            acc.log_term + F.log((trials - k + 1) / k) + log_odds, acc.total
        )

    steps = F.when(successes > 0, F.sequence(F.lit(1), successes)).otherwise(F.array())
    final_state = F.aggregate(
        steps, make_state(trials * math.log1p(-probability), F.lit(0.0)), add_term
    )
    return F.when(successes <= trials * probability, final_state.total).otherwise(1.0)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in a text's ``windows``."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return (entry.words == prev_entry.words) | (entry.words == next_entry.words)

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        # The first start has no predecessor; ``least`` ignores the null and returns ``width``.
        increments = F.transform(
            starts, lambda s, i: F.least(s - F.get(starts, i - 1), width)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    width = F.lit(REPEAT_WINDOW)
    entries = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
    )
    n_repeated = let(
        let(F.sort_array(entries), find_repeated_starts), count_covered_words
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        n_repeated
    )
