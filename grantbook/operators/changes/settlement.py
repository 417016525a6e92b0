"""Fixed-point validation of procedures against each other's effects.

Procedures have cyclic dependencies: removing an employee invalidates their later grants, and an
earlier grant blocks the removal. But a verdict depends only on earlier requests, so each pass
corrects at least the earliest wrong verdict, and the fixed point matches serial execution.

Every request is validated once. Later passes revalidate only the requests on the worklist, and the
number of passes depends on the longest chain of verdict changes, not on the batch size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from grantbook.operators.changes.intake import PreparedRequests
from grantbook.operators.changes.procedure import Effect, Insert, Procedure
from grantbook.operators.changes.timeline import (
    Change,
    ReadDependency,
    StoredRows,
    Timeline,
)
from grantbook.operators.changes.worklist import Backlog, Worklist, build_worklists
from grantbook.plans.concurrency import run_in_parallel
from grantbook.plans.lineage import materialize_with_metrics
from grantbook.sources.catalog import Catalog


@dataclass(frozen=True)
class ValidationResult:
    """The ``verdicts`` for all of a procedure's requests after a validation pass."""

    verdicts: DataFrame
    # The verdicts produced by this pass, plus the previous verdicts they replace.
    news: DataFrame
    questions: Sequence[ReadDependency]
    # A checksum of each effect's output. Effects that apply to no request are omitted.
    digests: Mapping[Effect, int]
    # Tables for which a request references an id generated in this batch.
    builds_on: set[str]

    def questions_about(
        self, effect: Effect, is_own_effect: bool
    ) -> list[ReadDependency]:
        """Return the read dependencies that a change to ``effect`` may invalidate.

        A procedure resolves conflicts between its own requests, but cannot see the rows they insert
        until the next pass.
        """
        return [
            dependency
            for dependency in self.questions
            if isinstance(effect, dependency.kind)
            and effect.table == dependency.source.table
            if (
                effect.table in self.builds_on
                if dependency.by_id
                else not is_own_effect
            )
        ]


def validate_until_stable(
    catalog: Catalog,
    batch: PreparedRequests,
    groups: Sequence[Sequence[Procedure]],
    chained: bool,
) -> Mapping[Procedure, ValidationResult]:
    """Return each procedure's final result. Procedures in a group are validated in parallel."""
    validator = FixedPointValidator(catalog, batch, chained)
    for group in groups:
        validator.run_pass(dict.fromkeys(group))
        # Converge self-dependent procedures first, since later groups may reference their inserts.
        validator.catch_up(p for p in group if validator.builds_on_itself(p))
    validator.catch_up(batch.calls)
    return validator.judged


class FixedPointValidator:
    """Tracks each procedure's latest validation result and its pending changes."""

    def __init__(self, catalog: Catalog, batch: PreparedRequests, chained: bool):
        self.judged: dict[Procedure, ValidationResult] = {}
        self._intake, self._chained = batch, chained
        self._unseen: dict[Procedure, list[tuple[ReadDependency, Change]]] = (
            defaultdict(list)
        )
        repeatedly = len(batch.calls) > 1
        self._stored = {
            procedure: StoredRows(
                catalog, calls, batch.size, repeatedly, batch.counts[procedure]
            )
            for procedure, calls in batch.calls.items()
        }

    def builds_on_itself(self, procedure: Procedure) -> bool:
        return any(
            change.effect in procedure.effects for _, change in self._unseen[procedure]
        )

    def catch_up(self, procedures: Iterable[Procedure]) -> None:
        """Run passes until none of the ``procedures`` has pending changes."""
        procedures = list(procedures)
        while stale := [
            procedure for procedure in procedures if self._unseen[procedure]
        ]:
            backlogs = {
                p: Backlog(self.judged[p].verdicts, self._unseen.pop(p)) for p in stale
            }
            worklists = build_worklists(backlogs, self._changes(Insert))
            self.run_pass({worklist.procedure: worklist for worklist in worklists})

    def run_pass(self, worklists: Mapping[Procedure, Worklist | None]) -> None:
        """Validate each procedure's worklist (all requests if None) against the current effects."""
        previous = dict(self.judged)
        results = run_in_parallel(
            partial(self._judge, *item) for item in worklists.items()
        )
        self.judged.update(zip(worklists, results))
        for procedure, result in zip(worklists, results):
            previous_digests = (
                previous[procedure].digests if procedure in previous else {}
            )
            for effect in procedure.effects:
                if result.digests.get(effect) != previous_digests.get(effect):
                    self._announce(procedure, Change(effect, result.news))

    def _announce(self, source: Procedure, change: Change) -> None:
        for procedure, result in self.judged.items():
            dependencies = result.questions_about(change.effect, procedure is source)
            self._unseen[procedure] += [
                (dependency, change) for dependency in dependencies
            ]

    def _changes(self, kind: type[Effect] = Effect) -> list[Change]:
        results = self.judged.values()
        return [
            Change(e, r.verdicts)
            for r in results
            for e in r.digests
            if isinstance(e, kind)
        ]

    def _judge(
        self, procedure: Procedure, worklist: Worklist | None
    ) -> ValidationResult:
        calls = self._intake.calls[procedure]
        stored = self._stored[procedure]
        if worklist:
            calls = worklist.select(calls)
            stored = stored.for_only(calls)
        external = [
            change
            for change in self._changes()
            if change.effect not in procedure.effects
        ]
        state = Timeline(
            stored, external, self._changes(Insert) if self._chained else None
        )
        rows = procedure.judge(state, calls).selectExpr(
            "*", "true AS _is_due", "true AS _stands"
        )
        if not worklist:
            return self._recorded(procedure, rows, state.questions)
        previous = self.judged[procedure]
        marked = worklist.mark(previous.verdicts, "_is_due").selectExpr(
            "*", "NOT _is_due AS _stands"
        )
        return self._recorded(procedure, rows.unionByName(marked), previous.questions)

    def _recorded(
        self,
        procedure: Procedure,
        rows: DataFrame,
        dependencies: Sequence[ReadDependency],
    ) -> ValidationResult:
        def checksum_expr(effect: Effect) -> str:
            return f"bit_xor(IF(_stands AND {effect.applies}, {effect.digest}, NULL))"

        def references_new_id_expr(dependency: ReadDependency) -> str:
            [key] = dependency.source.on.values()
            ids = self._intake.issued.get(dependency.source.table, range(0))
            return f"bool_or({key} >= {ids.start} AND {key} < {ids.stop})"

        effects = {f"effect_{i}": effect for i, effect in enumerate(procedure.effects)}
        id_lookups = {
            f"question_{i}": dep for i, dep in enumerate(dependencies) if dep.by_id
        }
        rows, metrics = materialize_with_metrics(
            rows,
            **{name: checksum_expr(effect) for name, effect in effects.items()},
            **{name: references_new_id_expr(dep) for name, dep in id_lookups.items()},
        )
        verdicts, delta = (
            rows.where(f).drop("_stands", "_is_due") for f in ("_stands", "_is_due")
        )
        digests = {
            effects[name]: metrics[name]
            for name in effects
            if metrics[name] is not None
        }
        new_id_tables = {
            dep.source.table for name, dep in id_lookups.items() if metrics[name]
        }
        return ValidationResult(verdicts, delta, dependencies, digests, new_id_tables)
