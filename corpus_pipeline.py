"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.llm import stages
from grantbook.llm.frames import read_table
from grantbook.plans.lineage import materialize

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("line_dedup", stages.strip_repeated_lines),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``. Each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
