"""Stages of the corpus pipeline.

Each stage takes a Spark session, the previous stage's output and the folder of auxiliary tables.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.llm import bpe
from grantbook.llm.decontamination import find_benchmark_matches
from grantbook.llm.frames import filter_by_ids, read_table, exclude_ids
from grantbook.llm.jaccard import group_near_duplicates
from grantbook.llm.language import identify_languages, train_language_model
from grantbook.llm.lines import without_repeated_lines
from grantbook.plans.joins import build_agg_columns
from grantbook.plans.lineage import materialize, materialize_and_clean_up

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that score below ``MIN_LANGUAGE_SCORE``, such as those without letters.

    The model is trained on the documents' own ``lang`` column. If no language can be learned, texts
    cannot be scored and only those without letters are dropped. Rows with a null ``doc_id`` are
    always dropped because later stages cannot identify them. Duplicate rows are kept or dropped
    together.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if (
        "lang" not in docs.columns
        or not (model := train_language_model(docs)).languages
    ):
        return docs_with_id.where(F.col("text").rlike(r"\p{L}"))
    rejected_df = identify_languages(docs, model).where(
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    return exclude_ids(docs_with_id, materialize(rejected_df))


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep each frequently repeated line only in its newest document, and update ``n_chars``.

    Documents whose resulting text is null, empty or only whitespace are dropped. Duplicate rows
    count once towards a line's document frequency, and every copy is cleaned identically.
    """
    cleaned_df = without_repeated_lines(docs, keep="largest")
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn("n_chars", text_length)
    return cleaned_df.where(F.col("text").rlike(r"\S"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group and deduplicate repeated rows.

    Distinct texts that share an id are all kept if any of them is its group's representative. Null
    and empty texts never match another document and are kept.
    """
    agg_cols = build_agg_columns(
        goes="bool_and(doc_id != component_id)", copies="count(*)"
    )
    affected_df = materialize_and_clean_up(
        lambda: group_near_duplicates(docs)
        .groupBy("doc_id")
        .agg(*agg_cols)
        .where("goes OR copies > 1")
    )
    deduplicated_df = filter_by_ids(docs, affected_df.where("NOT goes")).dropDuplicates(
        ["doc_id", "text"]
    )
    return exclude_ids(docs, affected_df).union(deduplicated_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item from ``benchmark.parquet``.

    Null and empty texts never match and are kept. Rows sharing an id are kept or dropped together.
    """
    benchmark_df = read_table(spark, folder, "benchmark")
    return exclude_ids(
        docs,
        materialize_and_clean_up(lambda: find_benchmark_matches(docs, benchmark_df)),
    )


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize documents into ``(doc_id, n_tokens, ids, decoded_sha256)``.

    The digest lets consumers verify the token ids. Every input row, including duplicates, produces
    an output row. Null and empty texts have no token ids.
    """
    return bpe.round_trip(docs).selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "ids",
        "sha2(decoded, 256) decoded_sha256",
    )
