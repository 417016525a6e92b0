"""Truncate lineage by writing intermediate tables to the cluster's shared checkpoint directory.

A materialized table survives executor loss. It also gives Spark accurate size statistics for join
planning and allows column pruning for each consumer. These tables are deleted when the application
exits, or at the end of the :func:`scratch_scope` in which they were written.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantbook.files import Location

# Without dictionary encoding, writes are faster and on-disk size is closer to in-memory size.
_SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scoped_steps: ContextVar[list[Location] | None] = ContextVar(
    "scoped_steps", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits.

    Multi-batch jobs wrap each batch in a scope to keep scratch space from growing.
    """
    locations: list[Location] = []
    token = _scoped_steps.set(locations)
    try:
        yield
    finally:
        _scoped_steps.reset(token)
        for location in locations:
            location.discard()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nobody uses yet, under the folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="grantbook-"))
    return f"{sc.getCheckpointDir()}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using session ``spark`` if given.

    ``options`` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**_SCRATCH_OPTIONS, **options).parquet(path)
    if (locations := _scoped_steps.get()) is None:
        Location(spark, path).discard_on_exit()
    else:
        locations.append(Location(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with at least one partition per core, for compute-heavy work on small data."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else materialize(rows.repartition(num_cores))
    )


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it wrote."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build())


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL ``aggregates`` over them in the same pass."""
    observation = Observation()
    metrics = [F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


def counted(rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching the ``where`` predicate."""
    rows, metrics = materialize_with_metrics(rows, matching=f"count_if({where})")
    return rows, metrics["matching"]
