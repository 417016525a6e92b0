"""Find the requests that need revalidation because other requests' effects have changed.

A verdict can change only if an earlier request now has a different effect on a row that was read
for that request or for a conflicting one. The changed keys are therefore joined to the keys that
were read, and no other request is revalidated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.text import quoted
from grantbook.operators.changes.procedure import Delete, Procedure
from grantbook.operators.changes.timeline import Change, ReadDependency
from grantbook.plans import bloom
from grantbook.plans.joins import build_agg_columns, mark_found, union_all
from grantbook.plans.lineage import counted, materialize_with_metrics
from grantbook.schema import TABLES, Table


class Backlog(NamedTuple):
    """A procedure's ``verdicts`` and the pending changes that affect its read dependencies.

    Each change holds both the previous and the current verdicts for a subset of requests.
    """

    verdicts: DataFrame
    unseen: Sequence[tuple[ReadDependency, Change]]


class Worklist(NamedTuple):
    """One ``procedure``'s groups of conflicting requests to revalidate, as distinct hashes."""

    procedure: Procedure
    groups: DataFrame

    def mark(self, requests: DataFrame, flag: str) -> DataFrame:
        hashed = requests.selectExpr("*", _conflict_hash_expr(self.procedure))
        return mark_found(hashed, self.groups, flag).drop("_rivals")

    def select(self, requests: DataFrame) -> DataFrame:
        hashed = requests.selectExpr("*", _conflict_hash_expr(self.procedure))
        return hashed.join(self.groups, "_rivals", "left_semi").drop("_rivals")


def build_worklists(
    backlogs: Mapping[Procedure, Backlog], inserts: Sequence[Change]
) -> list[Worklist]:
    """Build a worklist for each procedure with stale verdicts, given the batch's ``inserts``."""
    dependency_keys = _DependencyKeys(inserts)
    probes = []
    for procedure, (verdicts, pending) in backlogs.items():
        read_keys = dict.fromkeys(
            dependency_keys.asked(dep, change) for dep, change in pending
        )
        explode_expr = f"explode(array({', '.join(read_keys)})) AS topic"
        operation = f"{quoted(procedure.operation)} AS operation"
        probes.append(
            verdicts.selectExpr(
                operation, "request_id", _conflict_hash_expr(procedure), explode_expr
            )
        )
    stale = (
        union_all(probes)
        .join(dependency_keys.changed(), "topic")
        .where("request_id > since")
    )
    stale, counts = materialize_with_metrics(
        stale.select("operation", "_rivals").distinct(),
        **{
            p.operation: f"count_if(operation = {quoted(p.operation)})"
            for p in backlogs
        },
    )
    groups = {
        p: stale.where(f"operation = {quoted(p.operation)}").select("_rivals")
        for p in backlogs
        if counts[p.operation]
    }
    return [
        Worklist(p, _broadcast_if_small(keys, counts[p.operation]))
        for p, keys in groups.items()
    ]


class _DependencyKeys:
    """Hashes a change's number with its key values, so that all dependencies share one join.

    A hash collision only causes a redundant revalidation. Each verdicts DataFrame is scanned once.
    """

    def __init__(self, inserts: Sequence[Change]):
        self._inserts = inserts
        self._numbers: dict[tuple, int] = defaultdict(count().__next__)
        self._events: dict[DataFrame, dict[int, str]] = defaultdict(dict)
        self._aliases: dict[DataFrame, dict[int, str]] = defaultdict(dict)

    def asked(self, dependency: ReadDependency, change: Change) -> str:
        """Register ``change`` and return SQL for the key that joins affected requests to it."""
        effect = change.effect
        join_keys = dependency.source.on
        shared_columns = [
            c for c in join_keys if c in effect.values or not isinstance(effect, Delete)
        ]
        columns = shared_columns or list(effect.values)
        number = self._numbers[(id(change), *columns)]
        hash_expr = partial(_dependency_hash_expr, TABLES[effect.table])
        key_expr = (
            f"IF({effect.applies}, {hash_expr(number, columns, effect.value)}, NULL)"
        )
        self._events[change.verdicts][
            number
        ] = f"{key_expr} AS topic, {effect.digest} AS digest"
        if shared_columns:
            return hash_expr(number, shared_columns, join_keys.get)

        # The delete and the lookup use different keys. Map between them via the rows, which have both.
        alias = self._numbers[id(change), id(dependency)]
        inserted = [
            (rows, e.value) for e, rows in self._inserts if e.table == effect.table
        ]
        for rows, value in [(dependency.stored, str), *inserted]:
            delete_key = hash_expr(number, columns, value)
            read_key = hash_expr(alias, join_keys, value)
            self._aliases[rows][alias] = f"{delete_key} AS topic, {read_key} AS alias"
        return hash_expr(alias, join_keys, join_keys.get)

    def changed(self) -> DataFrame:
        """Return the changed dependency keys, each with its earliest request id as ``since``."""
        # A request revalidated with the same effect appears twice, so its digests cancel under XOR.
        aggregates = build_agg_columns(
            since="min(request_id)", difference="bit_xor(digest)"
        )
        events = (
            _explode_dependency_keys(self._events, "request_id")
            .groupBy("topic")
            .agg(*aggregates)
        )
        changed, key_count = counted(
            events.where("difference != 0").select("topic", "since")
        )
        direct = _broadcast_if_small(changed, key_count)
        if not self._aliases:
            return direct
        indirect = (
            _explode_dependency_keys(self._aliases)
            .join(direct, "topic")
            .select("alias", "since")
        )
        earliest = (
            changed.union(indirect)
            .groupBy("topic")
            .agg(*build_agg_columns(since="min(since)"))
        )
        return _broadcast_if_small(*counted(earliest))


def _broadcast_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    """Broadcast ``keys`` if small enough, to avoid shuffling all the verdicts."""
    return F.broadcast(keys) if key_count <= bloom.MAX_BROADCAST_KEYS else keys


def _explode_dependency_keys(
    structs: Mapping[DataFrame, Mapping[int, str]], *columns: str
) -> DataFrame:
    def inline_expr(exprs: Iterable[str]) -> str:
        return f"inline(array({', '.join(f'struct({fields})' for fields in exprs)}))"

    frames = (
        rows.selectExpr(*columns, inline_expr(exprs.values()))
        for rows, exprs in structs.items()
    )
    return union_all(frames).where("topic IS NOT NULL")


def _dependency_hash_expr(
    table: Table, number: int, columns: Iterable[str], value: Callable[[str], str]
) -> str:
    """Return SQL for a hash that is null if any column's ``value`` is null, as nulls never match.

    Values are cast to their column's type, so equal values hash the same without string conversion.
    """
    values = [
        f"CAST({value(column)} AS {table.field(column).type})" for column in columns
    ]
    all_not_null = " AND ".join(f"({value}) IS NOT NULL" for value in values)
    return f"IF({all_not_null}, xxhash64({number}, {', '.join(values)}), NULL)"


def _conflict_hash_expr(procedure: Procedure) -> str:
    return f"xxhash64({', '.join(['0', *procedure.rivalry])}) AS _rivals"
