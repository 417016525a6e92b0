"""Read a table as a stream and commit each micro-batch to an output directory exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.files import Location
from grantbook.plans.lineage import materialize, scratch_scope
from grantbook.schema import REQUESTS_DDL, TABLES
from grantbook.session import prepare
from grantbook.sources.layouts import partition_for_keyed_reads
from grantbook.sources.output import Manifest, OutputFolder, parts_to_merge

# Session config: the maximum number of input files per micro-batch.
FILES_PER_BATCH_CONF = "spark.grantbook.filesPerBatch"

# Number of parts at the same compaction level that are merged into one.
FAN_IN = 10

# Boolean tombstone column: a change row with it set deletes its key from a keyed table.
DELETED_COLUMN = "_deleted"


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` as a stream from ``NAME.parquet``, a single file or an input directory.

    The path must exist, even if only as an empty directory. A snapshot has no such input path.
    """
    if not Location(spark, f"{folder}/{name}.parquet").exists():
        raise FileNotFoundError(
            f"{folder} has no {name}.parquet; name a source folder that has"
        )
    schema = REQUESTS_DDL if name == "requests" else TABLES[name].ddl
    reader = prepare(spark).readStream.schema(schema)
    reader = reader.option(
        "maxFilesPerTrigger", spark.conf.get(FILES_PER_BATCH_CONF, "1000")
    )
    # The file source would otherwise ignore files that arrive with an old modification time.
    reader = reader.option("maxFileAge", "36500d")
    # The file source accepts a single file only through a glob pattern.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def run_stream(
    stream: DataFrame,
    output: OutputFolder,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its id, checkpointing under ``output``.

    An aggregated stream emits only updated groups. The batch is materialized first, so that
    ``process_batch`` can read it repeatedly, or not at all, without affecting the streaming state.
    Data materialized for a batch is cleaned up once the batch has been processed.
    """
    spark = stream.sparkSession

    def process_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(materialize(batch, spark), batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_in_scope)
        .option("checkpointLocation", f"{output.uri}/_progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class StreamTable:
    """A table maintained by a stream. With a ``key`` it takes upserts; otherwise it is append-only.

    A batch writes only changed rows, and readers keep the latest row per key (merge-on-read). Every
    ``fan_in`` parts at the same level are compacted into one. Set ``probed`` if batches look up
    keys in the table: its large parts are then hash-partitioned so :meth:`rows_for` can prune them.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    fan_in: int = FAN_IN
    probed: bool = False

    def read(
        self,
        state: Manifest,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows, applying ``prefilter`` before row versions are merged."""
        if self.name not in state:
            return Manifest(state.spark, schemas={self.name: self.ddl}).read(self.name)
        df = prefilter(state.read(self.name))
        if not self.key:
            return df
        if len(state.parts[self.name]) > 1:
            df = self._latest(df)
        return df.where(f"NOT {DELETED_COLUMN}").drop("_batch", DELETED_COLUMN)

    def rows_for(self, state: Manifest, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``keys``."""
        pruned = state.near(self.name, keys)
        return self.read(pruned, lambda df: df.join(keys, list(self.key), "left_semi"))

    def next_part(
        self, state: Manifest, changes: DataFrame, batch_id: int
    ) -> tuple[Manifest, DataFrame]:
        """Return the state minus any parts due for compaction, and their rows plus ``changes``."""
        columns = [declaration.split()[0] for declaration in self.ddl.split(",")]
        if self.key:
            deleted_expr = (
                DELETED_COLUMN
                if DELETED_COLUMN in changes.columns
                else f"false AS {DELETED_COLUMN}"
            )
            columns += [f"{batch_id}L AS _batch", deleted_expr]
        num_to_compact = parts_to_merge(batch_id + 1, self.fan_in)
        state, df = state.with_newest(
            self.name, changes.selectExpr(*columns), num_to_compact
        )
        return state, self._latest(df) if self.key and num_to_compact else df

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_expr = f"max_by(struct({', '.join(versions.columns)}), _batch) AS row"
        return versions.groupBy(*self.key).agg(F.expr(latest_expr)).select("row.*")


Changes = Mapping[StreamTable, DataFrame]


def maintain_tables(
    stream: DataFrame,
    output: str | None,
    compute_changes: Callable[[DataFrame, Manifest], Changes],
    *,
    job: str,
    initial: Changes | None = None,
    every: str | None = None,
) -> Manifest:
    """Incrementally update tables from ``stream`` and return their final state.

    ``compute_changes`` maps a micro-batch and the current state to changes. These are committed
    together with the batch id, so a batch replayed after a restart is detected and skipped.
    """
    target = OutputFolder(stream.sparkSession, output)

    def commit(changes: Changes, batch_id: int) -> None:
        state = target.latest or Manifest(target.spark)
        new_parts, layouts = {}, {}
        for table, df in changes.items():
            state, part = table.next_part(state, df, batch_id)
            if table.probed:
                part, layouts[table.name] = partition_for_keyed_reads(part, table.key)
            new_parts[table.name] = part
        target.commit(
            append=new_parts,
            base=state,
            layouts=layouts,
            notes={"batch": batch_id},
            job=job,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > target.latest.notes["batch"]:
            commit(compute_changes(batch, target.latest), batch_id)

    if target.latest is None:
        commit(initial or {}, -1)
    elif target.latest.notes.get("job", job) != job:
        raise FileExistsError(f"{target.uri} belongs to {target.latest.notes['job']}")
    run_stream(stream, target, process_batch, every)
    return target.latest
