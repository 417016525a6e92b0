"""Entry points: each applies one operator to all of ``documents.parquet`` in a folder.

They return one row per document, with digests in the place of long texts and id lists, so that two
runs are cheap to compare. Use the operators themselves for the texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.llm import bpe, lexical_search, token_files
from grantbook.llm.decontamination import flag_contaminated
from grantbook.llm.frames import read_table, select_texts
from grantbook.llm.jaccard import group_near_duplicates
from grantbook.llm.language import identify_languages, train_language_model
from grantbook.llm.lines import drop_repeated_lines
from grantbook.llm.negatives import mine_hard_negatives
from grantbook.llm.passages import drop_repeated_passages
from grantbook.llm.personal_data import find_personal_data
from grantbook.llm.quality import evaluate_quality
from grantbook.llm.substrings import drop_copied_substrings
from grantbook.llm.toxicity import score_toxicity, train_toxicity_model
from grantbook.plans.lineage import new_scratch_path


def export_tokens(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    end_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, folder), output, end_id, tokenizer_file
    )
    tokens_df = token_files.read_token_files(spark, output)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply quality rules to each document, with per-language cutoffs calibrated on the labels."""
    quality_df = evaluate_quality(
        _read_documents(spark, folder), read_table(spark, folder, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "worst_rule", "severity", "cutoff"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain an item from ``benchmark.parquet`` and identify the match."""
    return flag_contaminated(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` of training for evaluation."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(0, folds=5)
    predictions_df = identify_languages(
        docs, train_language_model(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash the token ids and the decoded text."""
    return token_digests(bpe.round_trip(_read_documents(spark, folder), tokenizer_file))


def token_digests(round_trip_df: DataFrame) -> DataFrame:
    """Summarize ``(doc_id, ids, decoded)`` as a token count and two SHA-256 digests."""
    return round_trip_df.selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the PII spans in each document and list them as ``kind:start:end``."""
    counted_kinds = ["email", "ip", "card", "phone"]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_personal_data(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in counted_kinds
        ),
        F.sha2(format_spans(filter_spans(*counted_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Keep lines shared by three or more documents only in the newest, and hash the result."""
    cleaned_df = drop_repeated_lines(
        select_texts(_read_documents(spark, folder)), keep="largest"
    )
    return cleaned_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents at 0.8 Jaccard similarity on five-word shingles."""
    return group_near_duplicates(_read_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, with 25% of the labels ``held_out`` of training."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(2, folds=4)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    prediction_col = F.expr("CAST(score >= 0.3D AS int) AS predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", prediction_col
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove later occurrences of passages of 50 or more words, and return counts and a digest."""
    return drop_repeated_passages(_read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_words",
        "n_repeated_words",
        "n_removed_words",
        "array_join(transform(removed, r -> r.start || ':' || r.end), ',') AS removed",
        "sha2(text, 256) AS kept_sha256",
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each item in ``benchmark.parquet``."""
    index = lexical_search.build_index(_read_documents(spark, folder))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"))


def hard_negatives(
    spark: SparkSession, folder: str, anchor_every: int = 100
) -> DataFrame:
    """Mine five hard negatives for each of five positives per anchor.

    Anchors are the rows of ``embeddings`` whose ``vec_id`` is a multiple of ``anchor_every``.
    """
    is_anchor = F.col("vec_id") % anchor_every == 0
    return mine_hard_negatives(read_table(spark, folder, "embeddings"), is_anchor)


def copied_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word substrings also found under a lower id, and hash the remaining words."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = F.trim(F.regexp_replace("text", whitespace_pattern, " "))
    return drop_copied_substrings(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
