"""Audit log archival, partitioned by day."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from grantbook.files import Location
from grantbook.plans.joins import build_agg_columns, anti_join_history
from grantbook.plans.lineage import new_scratch_path
from grantbook.schema import TABLES
from grantbook.sources.catalog import AUDIT_LOG, Catalog


def archive_audit_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append new audit entries to the archive's ``log_day`` partitions and return daily counts.

    Progress is tracked by the archive itself. Entries are deduplicated against it by ``log_id``, so
    late-arriving entries, overlapping exports and partial runs all lead to the same result.
    """
    archive = Location(spark, output or new_scratch_path(spark, "output"))
    entries = Catalog.open(spark, folder)[AUDIT_LOG]
    if archive.exists():
        entries = anti_join_history(entries, read_archive(spark, archive.uri), "log_id")
    dated_df = entries.selectExpr(
        "*", "coalesce(string(date(performed_at)), 'unknown') AS log_day"
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        # Range partitioning keeps low-volume days in one file and splits large days across tasks.
        dated_df.repartitionByRange(num_partitions, "log_day", "log_id")
        .sortWithinPartitions("log_day", "log_id")
        .write.partitionBy("log_day")
        # Reusing an attempt id would also commit pending files left by an interrupted run.
        .option("mapreduce.job.application.attempt.id", secrets.randbits(30) + 1)
        .mode("append")
        .parquet(archive.uri)
    )
    aggregations = build_agg_columns(
        entries="count(*)",
        actors="count(DISTINCT performed_by)",
        first_log_id="min(log_id)",
        last_log_id="max(log_id)",
    )
    return read_archive(spark, archive.uri).groupBy("log_day").agg(*aggregations)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived audit entries. Filtering on ``log_day`` enables partition pruning."""
    return spark.read.schema(f"{TABLES[AUDIT_LOG].ddl}, log_day string").parquet(
        archive
    )
