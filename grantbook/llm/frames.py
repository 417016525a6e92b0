"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.plans.lineage import materialize
from grantbook.session import prepare

MAX_BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by "", and ``extra_cols``."""
    prepare(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def broadcast_if_small(rows: DataFrame, row_bytes_expr: str) -> DataFrame:
    """Add a broadcast hint to materialized ``rows`` if they fit in ``MAX_BROADCAST_BYTES``.

    ``row_bytes_expr`` is a SQL expression that estimates each row's size. Broadcasting avoids
    shuffling the texts on the other side of the join. Larger inputs use a regular shuffle join.
    """
    total_bytes = rows.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0]
    return F.broadcast(rows) if total_bytes <= MAX_BROADCAST_BYTES else rows


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter ``docs`` to rows whose ``doc_id`` is in materialized ``ids``, keeping all columns."""
    ids = broadcast_if_small(ids.select("doc_id"), "32")
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return filter_by_ids(docs, ids, "left_anti")


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark deletes the shuffle files of completed steps.

    Spark deletes them when their plans are garbage collected, which takes 30 minutes on an idle JVM.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each write's shuffle files as soon as the write completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def settled(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and release the shuffle files and broadcasts used to compute them."""
    materialized = materialize(rows)
    clean_up_shuffle_files(materialized.sparkSession)
    return materialized


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def positions(count: Column, step: Column | int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array column, empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array()
    )


def shingles(words: Column, width: int) -> Column:
    """Return all n-grams of ``width`` consecutive ``words`` as space-joined strings."""
    return let(
        words,
        lambda tokens: F.transform(
            positions(F.size(tokens) - width + 1),
            lambda start: F.concat_ws(" ", *(tokens[start + i] for i in range(width))),
        ),
    )
