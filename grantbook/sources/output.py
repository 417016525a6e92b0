"""Output directories with atomic commits across multiple Parquet tables.

A job writes its tables to a new subdirectory and then creates the next numbered manifest, which
lists the *parts* (Parquet directories or single files) of every table::

    output/
        manifest-0000000001.json
        data-0000000001-3fa85f64/employees/part-...parquet

Readers use the latest manifest. An interrupted run writes none, so its files are never visible,
and a rerun replaces a result without deleting or overwriting anything. A single writer is assumed.
Each manifest records the job that wrote it. Another job may build on it, but not replace it.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections import defaultdict
from collections.abc import Mapping, Set
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from grantbook.files import Location, path_of
from grantbook.plans.concurrency import run_in_parallel
from grantbook.plans.lineage import new_scratch_path
from grantbook.sources.layouts import BucketedLayout, HashPartitionedLayout, Layout


@dataclass(frozen=True)
class Manifest:
    """A committed snapshot: each table's parts and schema, plus job metadata in ``notes``.

    ``buckets`` holds the layouts of bucketed parts, used only when a table has a single part.
    ``folders`` holds the layouts of hash-partitioned parts; see :meth:`near`.
    """

    spark: SparkSession
    parts: Mapping[str, list[str]] = field(default_factory=dict)
    schemas: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    folder: str | None = None
    buckets: Mapping[str, BucketedLayout] = field(default_factory=dict)
    folders: Mapping[str, HashPartitionedLayout] = field(default_factory=dict)
    # Listing a large table's files is slow, so each table is opened only once.
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __contains__(self, name: str) -> bool:
        return name in self.schemas

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` with its recorded schema. A table with no parts is empty."""
        parts = self.parts.get(name)
        schema = self.schemas[name]
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        if name in self._opened:
            return self._opened[name]
        if len(parts) == 1 and parts[0] in self.buckets:
            df = self.buckets[parts[0]].read(self.spark, schema, parts[0])
        else:
            # Skip partition discovery: the hash partition column is not in the table's schema.
            is_partitioned = any(part in self.folders for part in parts)
            df = self.spark.read.schema(schema).parquet(
                *parts, recursiveFileLookup=is_partitioned
            )
        return self._opened.setdefault(name, df)

    def near(self, name: str, keys: DataFrame) -> Manifest:
        """Return a manifest with table ``name`` pruned to the partitions that may hold ``keys``.

        Key columns must match the table's names and types. Only hash-partitioned parts are pruned.
        """
        parts = self.parts.get(name, [])
        layouts = {part: self.folders[part] for part in parts if part in self.folders}
        if not layouts:
            return self
        # Safe to collect: no set is larger than its part's partition count, which is bounded.
        partition_ids = keys.selectExpr(
            *(f"collect_set({layout.number})" for layout in layouts.values())
        ).first()
        paths = {
            part: layouts[part].paths(part, ids)
            for part, ids in zip(layouts, partition_ids)
        }
        pruned = [path for part in parts for path in paths.get(part, [part])]
        return self if pruned == parts else self.with_parts(name, pruned)

    def files(self, name: str) -> set[str]:
        return (
            set(map(path_of, self.read(name).inputFiles()))
            if self.parts.get(name)
            else set()
        )

    def with_parts(self, name: str, parts: list[str]) -> Manifest:
        return dataclasses.replace(self, parts={**self.parts, name: parts})

    def without_files(self, name: str, files: Set[str]) -> tuple[Manifest, DataFrame]:
        """Return a manifest with ``files`` removed from a table, and the removed rows.

        A directory that loses a file is replaced by a list of its remaining files. A partitioned
        table is removed entirely, since its partition values are stored only in directory names.
        """
        parts = dict.fromkeys(self.parts[name])
        part_files = defaultdict(set)
        for file in self.files(name):
            part_files[file if file in parts else file.rpartition("/")[0]].add(file)
        if not part_files.keys() <= parts.keys():
            return self.with_parts(name, []), self.read(name)
        remaining = []
        for part in parts:
            remaining += (
                sorted(part_files[part] - files) if part_files[part] & files else [part]
            )
        return self.with_parts(name, remaining), self.with_parts(
            name, sorted(files)
        ).read(name)

    def with_newest(
        self, name: str, df: DataFrame, num_parts: int
    ) -> tuple[Manifest, DataFrame]:
        """Return a manifest without the last ``num_parts`` parts, and their union with ``df``."""
        parts = self.parts.get(name)
        if not (num_parts and parts):
            return self, df
        recent_df = self.with_parts(name, parts[-num_parts:]).read(name)
        return self.with_parts(name, parts[:-num_parts]), recent_df.unionByName(df)


def parts_to_merge(append_count: int, fan_in: int) -> int:
    """Return how many of the latest parts to compact into append number ``append_count``.

    Compaction happens when the count carries a digit in base ``fan_in``, so both the number of
    parts and the write amplification grow logarithmically with the number of appends.
    """
    num_parts = 0
    while append_count and append_count % fan_in == 0:
        append_count = append_count // fan_in
        num_parts = num_parts + fan_in - 1
    return num_parts


class OutputFolder:
    """A directory of committed snapshots. ``path`` defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._location = Location(spark, path or new_scratch_path(spark, "output"))
        self.uri = self._location.uri
        self.commits = 0
        self.latest: Manifest | None = None
        if manifest_file := self._location.last_match("manifest-*.json"):
            self._adopt(json.loads(manifest_file.read_text()))

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        base: Manifest | None = None,
        layouts: Mapping[str, Layout] | None = None,
        notes: Mapping[str, Any] | None = None,
        job: str | None = None,
    ) -> Manifest:
        """Write tables in parallel, then publish them atomically.

        The new snapshot is ``base`` with the tables in ``replace`` replaced and the rows in
        ``append`` appended. Other data in ``base`` is referenced in place, not copied. Unless
        ``base`` comes from this directory, the directory must be new or last written by ``job``.
        """
        replace, append, base = (
            replace or {},
            append or {},
            base or Manifest(self.spark),
        )
        last_job = self.latest.notes.get("job") if self.latest else job
        if last_job != job and base.folder != self.uri:
            raise FileExistsError(
                f"{job} would replace the result of {last_job} in {self.uri}"
            )
        version = self.commits + 1
        data_dir = f"{self.uri}/data-{version:010d}-{uuid.uuid4().hex[:8]}"
        tables = {**replace, **append}
        layouts = {name: (layouts or {}).get(name, Layout()) for name in tables}
        run_in_parallel(
            partial(layouts[n].write, df, f"{data_dir}/{n}") for n, df in tables.items()
        )

        parts = {
            name: paths for name, paths in base.parts.items() if name not in replace
        }
        parts |= {name: [*parts.get(name, []), f"{data_dir}/{name}"] for name in tables}
        schemas = {name: df.schema.toNullable().toDDL() for name, df in tables.items()}
        part_layouts = {
            **base.buckets,
            **base.folders,
            **{f"{data_dir}/{n}": layouts[n] for n in tables},
        }

        def serialize_layouts(layout_type: type[Layout]) -> dict[str, Any]:
            return {
                self._relative(path): dataclasses.asdict(part_layouts[path])
                for paths in parts.values()
                for path in paths
                if isinstance(part_layouts.get(path), layout_type)
            }

        content = {
            "number": version,
            "parts": {
                name: [self._relative(p) for p in paths]
                for name, paths in parts.items()
            },
            "buckets": serialize_layouts(BucketedLayout),
            "folders": serialize_layouts(HashPartitionedLayout),
            "schemas": {**base.schemas, **schemas},
            "notes": {**base.notes, **(notes or {}), "job": job},
        }
        (self._location / f"manifest-{version:010d}.json").create_text(
            json.dumps(content, indent=1)
        )
        return self._adopt(content)

    def _relative(self, path: str) -> str:
        """Make paths inside this directory relative, so that it can be moved or copied."""
        return (
            "." + path.removeprefix(self.uri)
            if path.startswith(f"{self.uri}/")
            else path
        )

    def _absolute(self, path: str) -> str:
        return self.uri + path.removeprefix(".") if path.startswith("./") else path

    def _adopt(self, content: Mapping[str, Any]) -> Manifest:
        parts = {
            name: list(map(self._absolute, paths))
            for name, paths in content["parts"].items()
        }
        self.commits = content["number"]
        bucket_layouts = {
            self._absolute(p): BucketedLayout(**b)
            for p, b in content.get("buckets", {}).items()
        }
        hash_layouts = {
            self._absolute(p): HashPartitionedLayout(**f)
            for p, f in content.get("folders", {}).items()
        }
        schemas = content["schemas"]
        notes = content["notes"]
        self.latest = Manifest(
            self.spark, parts, schemas, notes, self.uri, bucket_layouts, hash_layouts
        )
        return self.latest


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest committed version of table ``name`` from a job's output directory."""
    manifest = OutputFolder(spark, folder).latest
    if manifest is None:
        raise FileNotFoundError(f"no run has finished in {folder}")
    return manifest.read(name)
