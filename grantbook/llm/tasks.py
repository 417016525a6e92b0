"""Run NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantbook.files import Location
from grantbook.llm.arrays import split_by_size
from grantbook.plans.lineage import new_scratch_path

# Limits Python worker memory, since array operations need about 30 times the size of the text.
CHUNK_BYTES = 2 << 20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_configured_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()

# The columns of an output batch in schema order, as lists, NumPy arrays or Arrow arrays.
Columns = Sequence[Any]


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, and cap Arrow batch size if unset."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(4 * CHUNK_BYTES))
    if spark.sparkContext in _configured_contexts:
        return
    package = Path(__file__).parents[1]
    if package.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for file in package.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package.parent).as_posix(), file.read_bytes()
                )
        location = Location(spark, f"{new_scratch_path(spark, package.name)}.zip")
        location.create(zip_buffer.getvalue())
        location.discard_on_exit()
        spark.sparkContext.addPyFile(location.uri)
    _configured_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batch iterator, producing rows with ``schema``."""
    configure_executors(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers are reused and may still hold allocations from a more memory-intensive stage.
        pa.default_memory_pool().release_unused()
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk from :func:`iter_chunks`, producing rows with ``schema``."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, by, size)), schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of whole rows, each with about ``size`` bytes in column ``by``."""
    for batch in batches:
        for start, end in split_by_size(pc.binary_length(batch[by]).to_numpy(), size):
            yield batch.slice(start, end - start)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
