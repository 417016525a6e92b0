"""The catalogue: an immutable collection of the stored tables and the last id issued for each."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.files import Location
from grantbook.plans.concurrency import run_in_parallel
from grantbook.plans.joins import union_all
from grantbook.schema import OUTCOMES_DDL, TABLES
from grantbook.session import prepare
from grantbook.sources.edits import Edit, apply_edits, touched_files
from grantbook.sources.layouts import Layout
from grantbook.sources.output import Manifest, OutputFolder

AUDIT_LOG = "audit_logs"
OUTCOMES = "request_outcomes"
RESERVED_IDS = "reserved_ids"


@dataclass(frozen=True)
class Catalog:
    """Stored tables plus uncommitted changes. Read a table with ``catalog["employees"]``."""

    stored: Manifest
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    appended: Mapping[str, DataFrame] = field(default_factory=dict)
    issued: Mapping[str, int] = field(default_factory=dict)
    edits: Mapping[str, Sequence[Edit]] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, optional: Iterable[str] = ()
    ) -> Catalog:
        """Open a job's output folder, or an export with one ``NAME.parquet`` per table.

        An export may omit the audit log and the ``optional`` tables, which then default to empty.
        """
        source = OutputFolder(prepare(spark), folder)
        if source.latest:
            return cls(source.latest, issued=source.latest.notes.get("last_ids", {}))
        parts = {name: [f"{source.uri}/{name}.parquet"] for name in TABLES}
        for name in (AUDIT_LOG, *optional):
            parts[name] = [
                path for path in parts[name] if Location(spark, path).exists()
            ]
        return cls(replace(cls.empty(spark).stored, parts=parts, folder=source.uri))

    @classmethod
    def empty(cls, spark: SparkSession) -> Catalog:
        schemas = {name: table.ddl for name, table in TABLES.items()} | {
            OUTCOMES: OUTCOMES_DDL
        }
        return cls(Manifest(prepare(spark), schemas=schemas))

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Catalog:
        """Create a catalogue from DataFrames, cast to the table schemas. Omitted tables are empty."""
        typed_tables = {
            name: df.selectExpr(
                *(
                    f"CAST({f.name} AS {f.type}) AS {f.name}"
                    for f in TABLES[name].fields
                )
            )
            for name, df in tables.items()
        }
        return replace(cls.empty(spark), replaced=typed_tables)

    @property
    def spark(self) -> SparkSession:
        return self.stored.spark

    def __contains__(self, name: str) -> bool:
        return name in self.stored or name in self.replaced or name in self.appended

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"the catalogue has no table {name!r}")
        appended_dfs = [self.appended[name]] if name in self.appended else []
        if name in self.replaced:
            return union_all([self.replaced[name], *appended_dfs])
        if name in self.stored:
            return union_all(
                [
                    apply_edits(self.stored.read(name), self.edits.get(name, ())),
                    *appended_dfs,
                ]
            )
        return self.appended[name]

    def with_table(self, name: str, df: DataFrame) -> Catalog:
        """Return a copy with table ``name`` overwritten by ``df``."""
        appended = {
            table: appended_df
            for table, appended_df in self.appended.items()
            if table != name
        }
        edits = {
            table: table_edits
            for table, table_edits in self.edits.items()
            if table != name
        }
        return replace(
            self, replaced={**self.replaced, name: df}, appended=appended, edits=edits
        )

    def with_edit(self, name: str, edit: Edit) -> Catalog:
        """Return a copy with an update or delete applied to the current rows of table ``name``."""
        if name in self.replaced or name not in self.stored:
            return self.with_table(name, edit.change(self[name]))
        edited_appends = (
            {name: edit.change(self.appended[name])} if name in self.appended else {}
        )
        edits = {**self.edits, name: [*self.edits.get(name, ()), edit]}
        return replace(self, appended={**self.appended, **edited_appends}, edits=edits)

    def with_rows(self, name: str, df: DataFrame) -> Catalog:
        """Return a copy with ``df`` appended to table ``name``."""
        if name in self.appended:
            df = self.appended[name].unionByName(df)
        return replace(self, appended={**self.appended, name: df})

    def with_merged_parts(self, num_parts: int) -> Catalog:
        """Return a copy in which each append also compacts its table's latest ``num_parts`` parts."""
        catalog = self._with_edits_as_appends()
        manifest, appended = catalog.stored, {}
        for name, df in catalog.appended.items():
            manifest, appended[name] = manifest.with_newest(name, df, num_parts)
        return replace(catalog, stored=manifest, appended=appended)

    def with_last_ids(self, last_ids: Mapping[str, int]) -> Catalog:
        return replace(self, issued={**self.issued, **last_ids})

    def last_ids(self, table_names: Iterable[str]) -> dict[str, int]:
        """Return the last id issued for each of the given tables.

        Snapshots record this high-water mark because deletes can lower the maximum stored id, and
        ids must never be reused. For an export it is the maximum stored id, or 0.
        """
        table_names = list(dict.fromkeys(table_names))
        last_id_by_table = dict(self.issued)
        if untracked_tables := [
            name for name in table_names if name not in last_id_by_table
        ]:
            ids_df = union_all(
                self[name].selectExpr(f"'{name}' AS name", f"{TABLES[name].key} AS id")
                for name in untracked_tables
            )
            max_ids_df = ids_df.agg(
                *(
                    F.expr(f"max(IF(name = '{n}', id, NULL)) AS {n}")
                    for n in untracked_tables
                )
            )
            last_id_by_table |= max_ids_df.first().asDict()
        return {name: last_id_by_table[name] or 0 for name in table_names}

    def save(
        self,
        folder: str | OutputFolder | None = None,
        job: str = "a script",
        layouts: Mapping[str, Layout] | None = None,
    ) -> Catalog:
        """Commit the changes to ``folder`` as the next snapshot, and open that snapshot.

        Each changed table gets a new part containing its appended rows and the rewritten contents
        of files touched by an update or delete. All other files are referenced in place.

        An existing snapshot in ``folder`` must be the one that was opened, or the result of the same
        ``job`` on the same input. Otherwise ``FileExistsError`` is raised to prevent data loss.
        """
        target = (
            folder
            if isinstance(folder, OutputFolder)
            else OutputFolder(self.spark, folder)
        )
        catalog = self._with_edits_as_appends()
        manifest = target.commit(
            replace={name: self[name] for name in self.replaced},
            append={
                name: df
                for name, df in catalog.appended.items()
                if name not in self.replaced
            },
            base=catalog.stored,
            layouts=layouts,
            notes={"last_ids": dict(self.issued)},
            job=f"{job} on {self.stored.folder}",
        )
        return Catalog(manifest, issued=self.issued)

    def _with_edits_as_appends(self) -> Catalog:
        """Return an equivalent catalogue that drops touched files and appends their edited rows."""
        files_per_table = run_in_parallel(
            partial(touched_files, self.stored, *item) for item in self.edits.items()
        )
        catalog = replace(self, edits={})
        for (name, edits), files in zip(self.edits.items(), files_per_table):
            if files:
                manifest, df = catalog.stored.without_files(name, files)
                catalog = replace(catalog, stored=manifest).with_rows(
                    name, apply_edits(df, edits)
                )
        return catalog
