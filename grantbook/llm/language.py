"""Word-based language identification with backoff to progressively shorter character n-grams.

This follows the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016). A word in any language's
vocabulary is scored by its log frequency in each language. An out-of-vocabulary (OOV) word gets the
mean score of its longest known n-grams. A text's score is the sum over its words.

The model is an unpruned table of all counted features. Its most frequent words would be hot join
keys, so they are broadcast and scored map-side. All other words are scored by joining to the model.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.llm.arrays import (
    lengths_to_offsets,
    concat_groups,
    to_list_array,
    parent_indices,
)
from grantbook.llm.frames import passing_shuffles, select_texts
from grantbook.llm.hashing import Memo
from grantbook.llm.lexicon import (
    LETTER_WORD,
    split_letter_tokens,
    ngram_counts,
    word_counts,
)
from grantbook.llm.tasks import Columns, map_chunks
from grantbook.plans.joins import lookup
from grantbook.plans.lineage import materialize, materialize_and_clean_up

UNDETERMINED = "und"

_WORD = regex.compile(LETTER_WORD)
_WHOLE_WORDS = 0

# Smoothing: a feature unseen in a language is assumed to occur once in a sample this many times
# the size of the largest one.
_ABSENCE_FACTOR = 10


class LanguageModel(NamedTuple):
    """A model with ``entries`` of ``(length, feature, n, gains)`` for words (length 0) and n-grams.

    For each of ``languages``, ``gains`` holds the feature's log frequency minus that of an unseen
    feature.
    """

    entries: DataFrame
    languages: list[str]
    max_ngram: int


def train_language_model(docs: DataFrame, max_ngram: int = 5) -> LanguageModel:
    """Train on the word and n-gram counts of rows with a non-null ``lang``, without pruning."""
    labelled = select_texts(docs, F.col("lang").cast("string").alias("label")).dropna(
        subset="label"
    )
    with passing_shuffles(docs.sparkSession):
        counts = materialize_and_clean_up(lambda: _count_features(labelled, max_ngram))
        # Collects only one row per language and length.
        totals = counts.groupBy("label", "length").sum("n").collect()
        languages = sorted({label for label, _, _ in totals})
        sample_sizes = np.ones((len(languages), max_ngram + 1))
        for label, length, total in totals:
            sample_sizes[languages.index(label), length] = total
        scales = (
            _ABSENCE_FACTOR * sample_sizes.max(axis=0, initial=1) / sample_sizes
        ).tolist()
        gains = F.array(*map(_gain, languages, scales)).cast("array<float>")
        entries = counts.groupBy("length", "feature").agg(
            F.expr("sum(n) n"), gains.alias("gains")
        )
        return LanguageModel(materialize(entries), languages, max_ngram)


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_broadcast_gains: int = 2_000_000
) -> DataFrame:
    """Predict each row's language from its text alone, returning ``(doc_id, lang_pred, score)``.

    Duplicate rows and rows with a null id are included. ``score`` is the predicted language's
    softmax score, from 0 to 1. Ties go to the language that sorts first. A text without letters, or
    any text under an empty model, is ``und`` with score 0. A long text is tokenized by a single
    task, which needs about 30 times the text's size in memory.

    ``max_broadcast_gains`` caps the broadcast size (words times languages) and does not affect
    results.
    """
    if not model.languages:
        return select_texts(docs).selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    with passing_shuffles(docs.sparkSession):
        scored_texts = materialize_and_clean_up(
            lambda: _text_gains(select_texts(docs), model, max_broadcast_gains)
        )
    # The words of a text are highly correlated, so their evidence grows only as sqrt(n_words).
    odds = "exp((gain - array_max(gains)) / sqrt(n_words))"
    best_position = F.expr("int(array_position(gains, array_max(gains)))")
    prediction = F.element_at(F.lit(model.languages), best_position)
    return scored_texts.select(
        "doc_id",
        F.when(F.col("n_words") > 0, prediction)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.expr(
            f"IF(n_words > 0, 1 / aggregate(gains, 0D, (sum, gain) -> sum + {odds}), 0D) score"
        ),
    )


def _count_features(labelled: DataFrame, max_ngram: int) -> DataFrame:
    words = materialize(word_counts(labelled))
    # Drop the space unigram, which carries no signal for a word in an unknown script.
    ngrams = ngram_counts(words, max_ngram).where("gram != ' '")
    return words.selectExpr(
        "label", f"{_WHOLE_WORDS} AS length", "word AS feature", "n"
    ).union(ngrams.selectExpr("label", "length(gram)", "gram", "n"))


def _gain(language: str, scale_by_length: list[float]) -> Column:
    count = F.sum(F.when(F.col("label") == language, F.col("n")))
    return F.coalesce(
        F.log(count * F.get(F.lit(scale_by_length), "length")), F.lit(0.0)
    )


def _text_gains(
    texts: DataFrame, model: LanguageModel, max_broadcast_gains: int
) -> DataFrame:
    """Return ``(doc_id, n_words, gains)``, summed over each text's common and rare words."""
    vocabulary = model.entries.where(f"length = {_WHOLE_WORDS}").withColumnRenamed(
        "feature", "word"
    )
    n_languages = len(model.languages)
    # A word's text takes about as much memory as four gains.
    common_words = _CommonWords(
        _most_frequent_words(vocabulary, max_broadcast_gains // (n_languages + 4)),
        n_languages,
    )
    broadcast_words = texts.sparkSession.sparkContext.broadcast(common_words)
    partial_scores = map_chunks(
        texts,
        lambda chunk: [chunk["doc_id"], *broadcast_words.value.score(chunk["text"])],
        "doc_id long, n_words long, common array<double>, others array<string>",
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    occurrences = partial_scores.selectExpr("row", "explode(others) AS word")
    words = materialize(
        occurrences.select("word").distinct().join(vocabulary, "word", "left")
    )
    word_gains = words.where("gains IS NOT NULL").select("word", "gains")
    word_gains = materialize(
        word_gains.union(_backoff_gains(words.where("gains IS NULL"), model))
    )
    gain_sums = F.expr(f"{_per_language_array(model, 'sum(gains[{i}])')} AS rare")
    rare_gains = occurrences.join(word_gains, "word").groupBy("row").agg(gain_sums)
    total_gains = _per_language_array(model, "common[{i}] + coalesce(rare[{i}], 0)")
    return partial_scores.join(rare_gains, "row", "left").selectExpr(
        "doc_id", "n_words", f"{total_gains} AS gains"
    )


def _most_frequent_words(words: DataFrame, max_words: int) -> pa.Table:
    """Return ``(word, gains)`` for the most frequent words.

    The count threshold is the lowest power of two that selects at most ``max_words`` words.
    """
    log2_count = F.floor(F.log2("n"))
    min_power, n_words = 64, 0
    for power, count in sorted(
        words.groupBy(log2_count).count().collect(), reverse=True
    ):
        if (n_words := n_words + count) > max_words:
            break
        min_power = power
    return words.where(log2_count >= min_power).select("word", "gains").toArrow()


def _backoff_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(word, gains)``, averaged over each word's longest known n-grams, if it has any.

    The n-grams at a position are all prefixes of one character window (``stretch``). The longest
    known prefix is therefore looked up once per distinct window, and each word keeps only the
    positions with the longest match.
    """
    windows = words.selectExpr(
        "word", "explode(sequence(1, length(word) + 1)) AS start"
    ).selectExpr(
        "word", f"substring(' ' || word || ' ', start, {model.max_ngram}) AS stretch"
    )
    prefixes = (
        windows.select("stretch")
        .distinct()
        .selectExpr("stretch", "explode(sequence(1, length(stretch))) AS length")
        .selectExpr("*", "left(stretch, length) AS feature")
    )
    ngrams = model.entries.where(f"length != {_WHOLE_WORDS}")
    longest_gains = F.expr("max_by(gains, length) AS gains")
    matches = prefixes.join(ngrams, ["length", "feature"]).groupBy("stretch")
    mean_gains = F.expr(
        f"{_per_language_array(model, 'float(avg(gains[{i}]))')} AS gains"
    )
    return (
        lookup(
            windows,
            matches.agg(F.expr("max(length) AS length"), longest_gains),
            "stretch",
            "inner",
        )
        .groupBy("word", "length")
        .agg(mean_gains)
        .groupBy("word")
        .agg(longest_gains)
    )


def _per_language_array(model: LanguageModel, template: str) -> str:
    """Build a SQL array expression by substituting each language index for ``{i}``."""
    return (
        f"array({', '.join(template.format(i=i) for i in range(len(model.languages)))})"
    )


class _CommonWords:
    """The broadcast part of a model: ``(word, gains)``, with ``n_languages`` gains per word."""

    def __init__(self, entries: pa.Table, n_languages: int):
        self._words = entries["word"].combine_chunks().cast(pa.large_binary())
        self._gains = (
            entries["gains"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_languages)
        )

    def score(self, texts: pa.Array) -> Columns:
        """Return each text's word count, summed common-word gains and list of rare words."""
        tokens = split_letter_tokens(texts)
        normalized = concat_groups(
            tokens.mapped(self._memo).dictionary_decode(), tokens.bounds
        )
        word_lists = pc.split_pattern(normalized, " ")
        words = word_lists.flatten()
        bounds = word_lists.offsets.to_numpy()
        word_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        is_common = word_indices >= 0
        rows = parent_indices(bounds)[is_common]
        gains = self._gains[word_indices[is_common]]
        sums = np.stack(
            [np.bincount(rows, column, len(texts)) for column in gains.T],
            1,
            dtype=float,
        )
        # Each word has a trailing space, so the last element of each split text is empty.
        is_rare = ~is_common
        is_rare[bounds[1:] - 1] = False
        return [
            np.diff(bounds).astype(np.int64) - 1,
            to_list_array(sums.ravel(), sums.shape[1] * np.arange(len(texts) + 1)),
            to_list_array(
                words.filter(is_rare).cast(pa.string()),
                lengths_to_offsets(is_rare)[bounds],
            ),
        ]

    @cached_property
    def _memo(self) -> Memo:
        return Memo(lambda tokens: map(_normalize_token, tokens))


def _normalize_token(token: bytes) -> bytes:
    """Return the lowercased words in ``token``, each followed by a space."""
    return " ".join(
        [*_WORD.findall(token.decode(errors="replace").lower()), ""]
    ).encode()
