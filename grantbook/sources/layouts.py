"""Partitioned and bucketed file layouts that let readers prune a scan or avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from grantbook.functions.text import quoted
from grantbook.plans.lineage import counted

ROWS_PER_FOLDER = 10_000
# Maximum number of hash partitions. At this limit, partitions grow in size instead.
_MAX_FOLDERS = 100_000


class Layout:
    """The default layout: one file per DataFrame partition."""

    def write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)


@dataclass(frozen=True)
class HashPartitionedLayout(Layout):
    """A layout of ``count`` partition directories, assigned by a hash of the ``key`` columns.

    A key's partition is computed from its hash, so it can be located without a directory listing.
    The partitions listed in ``empty`` have no directory.
    """

    count: int
    key: Sequence[str]
    empty: Sequence[int] = ()

    @property
    def number(self) -> str:
        """The SQL expression for a row's partition id."""
        return f"int(pmod(xxhash64({', '.join(self.key)}), {self.count}))"

    def write(self, rows: DataFrame, path: str) -> None:
        hashed_df = rows.selectExpr("*", f"{self.number} AS hash_folder")
        hashed_df.repartition("hash_folder").write.partitionBy("hash_folder").parquet(
            path
        )

    def paths(self, path: str, partition_ids: Sequence[int]) -> list[str]:
        """Return the partitions' paths, or the root if most are needed, as one listing is faster."""
        if 2 * len(partition_ids) > self.count:
            return [path]
        return [
            f"{path}/hash_folder={n}" for n in sorted({*partition_ids} - {*self.empty})
        ]


def partition_for_keyed_reads(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Layout]:
    """Materialize ``rows`` and choose a layout sized to the row count. ``key`` must be unique."""
    rows, row_count = counted(rows)
    if row_count <= ROWS_PER_FOLDER:
        return rows, Layout()
    layout = HashPartitionedLayout(
        min(ceil(row_count / ROWS_PER_FOLDER), _MAX_FOLDERS), key
    )
    non_empty_partitions = rows.selectExpr(f"collect_set({layout.number})").first()[0]
    return rows, replace(
        layout, empty=sorted({*range(layout.count)} - {*non_empty_partitions})
    )


@dataclass(frozen=True)
class BucketedLayout(Layout):
    """A layout of ``count`` buckets, hashed on the first ``order`` column and sorted by ``order``.

    Grouping by that column needs no shuffle, nor does joining two tables with equal bucket counts.
    Spark supports bucketing only through a table definition, so each access creates a table and
    drops it immediately. The table is external, so dropping it does not delete the files.
    """

    count: int
    order: Sequence[str]

    def write(self, rows: DataFrame, path: str) -> None:
        bucket_col = self.order[0]
        writer = (
            rows.repartition(self.count, bucket_col)
            .write.bucketBy(self.count, bucket_col)
            .sortBy(*self.order)
        )
        with _temporary_table(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path)

    def read(self, spark: SparkSession, schema: str, path: str) -> DataFrame:
        # Spark 4.1 would otherwise treat a union of bucketed scans as bucketed and group incorrectly.
        spark.conf.set("spark.sql.unionOutputPartitioning", "false")
        with _temporary_table(spark) as table_name:
            spark.sql(f"""CREATE TABLE {table_name} ({schema}) USING parquet
                CLUSTERED BY ({self.order[0]}) SORTED BY ({", ".join(self.order)})
                INTO {self.count} BUCKETS LOCATION {quoted(path)}""")
            return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.grantbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
