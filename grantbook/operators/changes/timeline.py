"""Point-in-time catalog lookups: stored rows plus the effects of all earlier requests."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.operators.changes.procedure import Delete, Effect, Insert, Update
from grantbook.plans import bloom
from grantbook.plans.concurrency import run_in_parallel
from grantbook.plans.joins import build_agg_columns, lookup, union_all
from grantbook.plans.lineage import counted, materialize
from grantbook.plans.ordering import with_running_values
from grantbook.schema import TABLES
from grantbook.sources.catalog import Catalog

_MAX_REQUEST_ID = 2**63 - 1

# A large batch references most rows of these tables, so pruning would cost more than it saves.
_SMALL_TABLES = {"departments", "catalog_terms"}

# Organization and taxonomy tables. Every other table is far larger than a batch of requests.
_DIMENSION_TABLES = {"employees", *_SMALL_TABLES}


class Change(NamedTuple):
    """An effect and the validated requests it may apply to."""

    effect: Effect
    verdicts: DataFrame


class MatchSpec:
    """The join keys that match rows of ``table`` to requests.

    ``columns`` have the same name on both sides. ``aliases`` maps other table columns to their
    request columns.
    """

    def __init__(self, table: str, *columns: str, **aliases: str):
        self.table = table
        self.on: Mapping[str, str] = {name: name for name in columns} | aliases


class ReadDependency(NamedTuple):
    """A read of ``source`` that effects of type ``kind`` may invalidate.

    ``by_id`` is set if requests can match inserted rows only by id. For deletes, ``stored`` holds
    all the ids of the stored rows that were read.
    """

    kind: type[Effect]
    source: MatchSpec
    by_id: bool = False
    stored: DataFrame | None = None


class StoredRows:
    """The stored rows referenced by one procedure's ``calls``.

    ``batch_size`` is an upper bound on the total request count, and ``max_calls`` on the number of
    ``calls``. If the calls may be validated ``repeatedly``, each pruned subset of a large table is
    materialized once, so later passes do not rescan the table.
    """

    def __init__(
        self,
        catalog: Catalog,
        calls: DataFrame,
        batch_size: int,
        repeatedly: bool = False,
        max_calls: int | None = None,
    ):
        self.catalog = catalog
        self.batch_size = batch_size
        self._calls = calls
        self._most_calls = batch_size if max_calls is None else max_calls
        self._repeatedly = repeatedly
        self._excerpts: dict[tuple, DataFrame] = {}

    def matching(self, source: MatchSpec, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` for a superset of the rows that match a call."""
        rows = self.catalog[source.table].select(*columns)
        if source.table in _DIMENSION_TABLES:
            return self.thinned(rows, source)
        key = (source.table, *source.on.items(), *columns)
        if key not in self._excerpts:
            pruned = self._named(rows, source)
            self._excerpts[key] = materialize(pruned) if self._repeatedly else pruned
        return self._excerpts[key]

    def thinned(self, rows: DataFrame, source: MatchSpec) -> DataFrame:
        """Prune ``rows`` to a superset of those that match a call, without caching the result.

        In a large batch, every lookup in every pass would otherwise shuffle all the rows.
        """
        if not self._is_worth_thinning(source):
            return rows
        cast_keys = {
            c: F.col(c).cast(TABLES[source.table].field(c).type) for c in source.on
        }
        return self._named(rows.withColumns(cast_keys), source)

    def followed(
        self, requests: DataFrame, rows: DataFrame, source: MatchSpec
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``requests`` and a superset of the ``rows`` that match their join keys.

        A key produced by an earlier lookup is not in the calls, so they cannot be used to prune its
        table. In a large batch, every pass would then shuffle the whole table, even when only a few
        calls need revalidation.
        """
        [key] = source.on.values()
        if key in self._calls.columns or not self._is_worth_thinning(source):
            return requests, rows
        requests = materialize(requests)
        return requests, bloom.narrowed(rows, requests.select(key), self._most_calls)

    def for_only(self, calls: DataFrame) -> StoredRows:
        """Return the stored rows for a subset of the calls. Small batches are not worth pruning."""
        return (
            self
            if self.batch_size <= bloom.MAX_BROADCAST_KEYS
            else _PrunedStoredRows(self, calls)
        )

    def _is_worth_thinning(self, source: MatchSpec) -> bool:
        is_large = self._repeatedly and self.batch_size > bloom.MAX_BROADCAST_KEYS
        return is_large and source.table not in _SMALL_TABLES

    def _named(self, rows: DataFrame, source: MatchSpec) -> DataFrame:
        """Prune ``rows`` by the calls' keys in the scan, avoiding a shuffle at any batch size."""
        join_keys = {
            column: key
            for column, key in source.on.items()
            if key in self._calls.columns
        }
        if not join_keys:
            return rows
        keys = self._calls.selectExpr(
            *(f"{key} AS {column}" for column, key in join_keys.items())
        )
        return bloom.narrowed(rows, keys, self._most_calls)


class _PrunedStoredRows(StoredRows):
    def __init__(self, parent: StoredRows, calls: DataFrame):
        super().__init__(parent.catalog, calls, parent.batch_size, repeatedly=True)
        self._whole = parent
        self._calls, self._most_calls = counted(calls)

    def matching(self, source: MatchSpec, columns: Sequence[str]) -> DataFrame:
        if source.table in _DIMENSION_TABLES:
            return super().matching(source, columns)
        return self._named(self._whole.matching(source, columns), source)


class Timeline:
    """Runs bulk catalog lookups as of each request's position in the journal.

    A row is visible from the request after the one that inserts it (``_since``) up to and including
    the one that deletes it (``_until``). Without ``changes``, every lookup is a plain join to the
    stored table. ``questions`` lists the read dependencies, which determine the changes that could
    invalidate the lookups so far. The request columns they reference must remain in the verdicts.

    Inserted rows can always be matched by value. ``chained_inserts`` are the inserts whose rows a
    request may also reference by id, or None if ids can refer only to stored rows.
    """

    def __init__(
        self,
        stored: StoredRows,
        changes: Iterable[Change] = (),
        chained_inserts: Sequence[Change] | None = None,
    ):
        self.catalog = stored.catalog
        self.batch_size = stored.batch_size
        self._questions: dict[tuple, ReadDependency] = {}
        self._stored = stored
        self._changes = list(changes)
        self._nameable = chained_inserts

    def include(self, effect: Effect, verdicts: DataFrame) -> None:
        """Make an effect of the procedure being validated visible to later lookups."""
        self._changes.append(Change(effect, verdicts))

    @property
    def questions(self) -> list[ReadDependency]:
        return list(self._questions.values())

    def stored(self, source: MatchSpec, *columns: str) -> DataFrame:
        """Return the ids and ``columns`` of the matching rows as they were before the batch."""
        table = TABLES[source.table]
        id_columns = [table.key, *(key.column for key in table.foreign_keys)]
        return self._stored.matching(
            source, sorted({*id_columns, *source.on, *columns})
        )

    def find(
        self,
        requests: DataFrame,
        table: str,
        key: str,
        flag: str,
        *,
        kind: str | None = None,
        **columns: str,
    ) -> DataFrame:
        """Join request column ``key`` to the table's primary key, optionally filtering by ``kind``.

        Adds ``flag``, which is true if the row exists as of the request, and if so the values of
        its ``columns`` before any update.
        """
        primary_key = TABLES[table].key
        source = MatchSpec(table, **{primary_key: key})
        required = [primary_key, *columns.values(), *(["kind"] if kind else [])]
        lifetimes = [
            self._stored_lifetimes(source, *required).selectExpr(
                "*", "bigint(NULL) AS _since"
            )
        ]
        if self._nameable is not None:
            self._ask(ReadDependency(Insert, source, by_id=True))
            if inserts := [
                change for change in self._nameable if change.effect.table == table
            ]:
                lifetimes.append(self._added_lifetimes(inserts, source, required))
        rows = union_all(lifetimes).where(f"kind = '{kind}'" if kind else "true")
        aliases = (f"{column} AS {name}" for name, column in columns.items())
        until_expr = f"coalesce(_until, {_MAX_REQUEST_ID}) AS _until"
        rows = rows.selectExpr(
            f"{primary_key} AS {key}", "_since", until_expr, *aliases
        )
        requests, rows = self._stored.followed(requests, rows, source)
        joined = lookup(requests, rows, key)
        exists = "(request_id <= _until) IS TRUE AND (request_id > _since) IS NOT FALSE"
        return joined.selectExpr(
            *requests.columns,
            *(f"IF({exists}, {name}, NULL) AS {name}" for name in columns),
            f"{exists} AS {flag}",
        )

    def find_employee(
        self, requests: DataFrame, key: str, role: str, **columns: str
    ) -> DataFrame:
        """Add ``<role>_exists`` and ``<role>_manager_id``, the employee's department manager."""
        department = f"{role}_department_id"
        manager = {f"{role}_manager_id": "manager_id"}
        columns[department] = "department_id"
        requests = self.find(requests, "employees", key, f"{role}_exists", **columns)
        return self.find(
            requests, "departments", department, f"{role}_is_posted", **manager
        )

    def any_row(self, requests: DataFrame, flag: str, *sources: MatchSpec) -> DataFrame:
        """Add ``flag``: whether any source has a matching row as of the request.

        Stored rows can only disappear and most inserted rows are never deleted, so they aggregate
        to one pair of bounds per key. Inserted rows that may be deleted are tracked with a running
        count in journal order instead.
        """
        keys = list(sources[0].on.values())
        open_ended, transient = [], []
        lifetimes = run_in_parallel(
            partial(self._stored_lifetimes, source) for source in sources
        )
        for source, stored in zip(sources, lifetimes):
            aliases = [f"{column} AS {key}" for column, key in source.on.items()]
            open_ended.append(
                stored.selectExpr(*aliases, "CAST(NULL AS bigint) AS _since", "_until")
            )
            if not (inserts := self._ask(ReadDependency(Insert, source))):
                continue
            inserted = self._added_lifetimes(inserts, source, list(source.on))
            if "_until" in inserted.columns:
                transient.append(inserted.selectExpr(*aliases, "_since", "_until"))
            else:
                open_ended.append(inserted.selectExpr(*aliases, "_since"))

        bounds = union_all(open_ended).groupBy(*keys)
        bounds = bounds.agg(
            *build_agg_columns(_since="min(_since)", _until="max(_until)")
        )
        deltas = [
            rows.selectExpr(
                *keys, "stack(2, _since, 1, _until, -1) AS (request_id, _step)"
            )
            for rows in transient
        ]
        requests = self._total_before(
            lookup(requests, bounds, keys), deltas, keys, "_passing"
        )
        exists = "(request_id <= _until OR request_id > _since OR _passing > 0) IS TRUE"
        return requests.selectExpr(
            "* EXCEPT (_since, _until, _passing)", f"{exists} AS {flag}"
        )

    def deletes_before(
        self, requests: DataFrame, output_col: str, source: MatchSpec
    ) -> DataFrame:
        """Add ``output_col``: the number of earlier requests that deleted all the matching rows."""
        aliases = [f"{column} AS {key}" for column, key in source.on.items()]
        deltas = [
            effect.rows(verdicts).selectExpr(*aliases, "request_id", "1 AS _step")
            for effect, verdicts in self._ask(
                ReadDependency(Delete, source, stored=self.stored(source))
            )
            if effect.values.keys() == source.on.keys()
        ]
        return self._total_before(
            requests, deltas, list(source.on.values()), output_col
        )

    def refresh(self, requests: DataFrame, table: str, column: str) -> DataFrame:
        """Update ``column``, read from the stored ``table``, to its value as of each request."""
        key = TABLES[table].key
        updates = [
            effect.rows(verdicts, [key, column]).selectExpr(
                key,
                "request_id",
                f"struct({column} AS value) AS _set",
                "true AS _is_event",
            )
            for effect, verdicts in self._ask(
                ReadDependency(Update, MatchSpec(table, key))
            )
            if column in effect.values
        ]
        if not updates:
            return requests
        merged = with_running_values(
            union_all([requests, *updates]),
            [key],
            ["request_id"],
            previous={"_latest": "_set"},
            at_most=self.batch_size,
        )
        current_value = F.expr(f"IF(_latest IS NULL, {column}, _latest.value)")
        refreshed = merged.where("_is_event IS NULL").withColumn(column, current_value)
        return refreshed.select(requests.columns)

    def _ask(self, dependency: ReadDependency) -> list[Change]:
        kind, source, by_id, _ = dependency
        self._questions.setdefault(
            (kind, source.table, *source.on.items(), by_id), dependency
        )
        return self._changes_of(kind, source.table)

    def _changes_of(self, kind: type[Effect], table: str) -> list[Change]:
        return [
            c
            for c in self._changes
            if isinstance(c.effect, kind) and c.effect.table == table
        ]

    def _stored_lifetimes(self, source: MatchSpec, *columns: str) -> DataFrame:
        """Return the stored rows with ``_until``, the id of the first request to delete each."""
        rows = self.stored(source, *columns)
        deletes = self._ask(ReadDependency(Delete, source, stored=rows))
        return self._until_first(
            rows.selectExpr("*", f"{_MAX_REQUEST_ID} AS _until"), deletes
        )

    @staticmethod
    def _until_first(rows: DataFrame, deletes: Iterable[Change]) -> DataFrame:
        deletes_by_keys = defaultdict(list)
        for change in deletes:
            deletes_by_keys[tuple(change.effect.values)].append(change)
        for join_keys, changes in deletes_by_keys.items():
            first_deletes = union_all(
                effect.rows(verdicts) for effect, verdicts in changes
            )
            first_deletes = first_deletes.selectExpr(*join_keys, "request_id AS _gone")
            # One procedure never deletes an id twice, so that case needs no deduplication.
            if len(changes) > 1 or not changes[0].effect.by_key:
                first_deletes = first_deletes.groupBy(*join_keys).agg(
                    F.expr("min(_gone) AS _gone")
                )
            rows = lookup(rows, first_deletes, join_keys).selectExpr(
                "* EXCEPT (_until, _gone)", "least(_until, _gone) AS _until"
            )
        return rows

    def _added_lifetimes(
        self, inserts: Sequence[Change], source: MatchSpec, columns: Sequence[str]
    ) -> DataFrame:
        """Return matching inserted rows with ``_since``, plus ``_until`` if they can be deleted."""
        deletes = self._changes_of(Delete, inserts[0].effect.table)
        key_deletes = [
            c for c in deletes if c.effect.by_key and self._nameable is not None
        ]
        value_deletes = [c for c in deletes if not c.effect.by_key]
        columns = sorted(
            set(columns).union(*(c.effect.values for c in key_deletes + value_deletes))
        )
        rows = union_all(effect.rows(verdicts, columns) for effect, verdicts in inserts)
        rows = self._stored.thinned(rows, source)
        if key_deletes or value_deletes:
            rows = self._until_first(
                rows.selectExpr("*", f"{_MAX_REQUEST_ID} AS _until"), key_deletes
            )
        for effect, verdicts in value_deletes:
            events = effect.rows(verdicts).selectExpr("*", "request_id AS _delete")
            # Sort by descending request id so that ``previous`` yields the next delete.
            merged = with_running_values(
                union_all([rows, events]),
                list(effect.values),
                ["~request_id"],
                previous={"_gone": "_delete"},
                at_most=self.batch_size,
            )
            rows = merged.where("_delete IS NULL").selectExpr(
                "* EXCEPT (_until, _gone, _delete)", "least(_until, _gone) AS _until"
            )
        return rows.withColumnRenamed("request_id", "_since")

    def _total_before(
        self,
        requests: DataFrame,
        deltas: Sequence[DataFrame],
        keys: Sequence[str],
        output_col: str,
    ) -> DataFrame:
        """Add ``output_col``: the per-key sum of ``_step`` in ``deltas`` before each request."""
        if not deltas:
            return requests.selectExpr("*", f"0L AS {output_col}")
        events = (
            union_all(deltas)
            .groupBy(*keys, "request_id")
            .agg(F.expr("sum(_step) AS _step"))
        )
        merged = with_running_values(
            union_all([requests, events]),
            keys,
            ["request_id", "_step IS NOT NULL"],
            totals={output_col: "coalesce(_step, 0)"},
            at_most=self.batch_size,
        )
        return merged.where("_step IS NULL").drop("_step")
