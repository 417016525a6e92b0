"""Apply a batch of requests for one or more procedures to a catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.operators.changes.intake import prepare_requests
from grantbook.operators.changes.procedure import (
    Delete,
    Effect,
    Insert,
    Procedure,
    Update,
)
from grantbook.operators.changes.settlement import validate_until_stable
from grantbook.operators.changes.timeline import Change
from grantbook.operators.integrity.rows import (
    apply_insert_defaults,
    delete_from,
    update_table,
)
from grantbook.operators.integrity.rules import build_outcomes
from grantbook.plans.joins import lookup, union_all
from grantbook.schema import TABLES
from grantbook.sources.catalog import OUTCOMES, RESERVED_IDS, Catalog
from grantbook.sources.requests import select_requests, read_requests

Stage = Procedure | Sequence[Procedure]


@dataclass(frozen=True)
class BatchResult:
    """The catalog after a batch, and each procedure's requests with their validation results."""

    catalog: Catalog
    verdicts: Mapping[Procedure, DataFrame]
    outcomes: DataFrame


def apply_requests(
    catalog: Catalog,
    requests: DataFrame,
    *stages: Stage,
    chained: bool = False,
    judged_by: Catalog | None = None,
) -> BatchResult:
    """Validate and apply the given procedures' requests, interleaved in ``request_id`` order.

    Each stage is a procedure, or a group of procedures validated together. Stage order does not
    affect the result, but validation converges fastest when a procedure follows its dependencies.
    Requests that already have an outcome in the catalog are skipped. Nothing is saved.

    Ids reference stored rows and, in a ``chained`` batch, also rows inserted by earlier requests.
    ``judged_by`` is a subset of the catalog to validate against; it must contain every row that
    these requests can look up.
    """
    groups = [
        [stage] if isinstance(stage, Procedure) else list(stage) for stage in stages
    ]
    procedures = [procedure for group in groups for procedure in group]
    if len(procedures) > 1 and (
        exclusive_ops := [p.operation for p in procedures if p.runs_alone]
    ):
        raise ValueError(
            f"{', '.join(exclusive_ops)} cannot share a batch with other procedures"
        )
    prepared = prepare_requests(catalog, requests, procedures, chained)
    validated = validate_until_stable(judged_by or catalog, prepared, groups, chained)

    outcomes = [
        build_outcomes(validated[p].verdicts, p.operation, p.subject)
        for p in procedures
    ]
    outcomes = union_all([*outcomes, *prepared.refusals])
    classified_dfs = {
        p: _with_payload(validated[p].verdicts, requests, p) for p in procedures
    }
    changes = [
        Change(effect, classified_dfs[p])
        for p in procedures
        for effect in p.effects
        if isinstance(effect, Insert) or effect in validated[p].digests
    ]
    for table in TABLES:
        catalog = _apply_table_changes(
            catalog, table, [c for c in changes if c.effect.table == table]
        )
    last_ids = {table: ids.stop - 1 for table, ids in prepared.issued.items()}
    catalog = catalog.with_rows(OUTCOMES, outcomes).with_last_ids(last_ids)
    if chained:
        catalog = catalog.with_rows(RESERVED_IDS, prepared.reserved_ids)
    return BatchResult(catalog, classified_dfs, outcomes)


def run_batch(
    spark: SparkSession,
    folder: str,
    output: str | None,
    requests_path: str | None,
    *stages: Stage,
) -> BatchResult:
    """Apply the requests in ``requests_path`` (default: ``folder``) and commit to ``output``."""
    requests = read_requests(spark, requests_path or folder)
    result = apply_requests(Catalog.open(spark, folder), requests, *stages)
    job_name = " and ".join(procedure.operation for procedure in result.verdicts)
    return replace(result, catalog=result.catalog.save(output, job_name))


def _with_payload(
    classified_df: DataFrame, requests: DataFrame, procedure: Procedure
) -> DataFrame:
    if not procedure.payload:
        return classified_df
    payload = select_requests(requests, procedure.operation, *procedure.payload)
    return classified_df.join(
        payload.dropDuplicates(["request_id"]), "request_id", "left"
    )


def _apply_table_changes(
    catalog: Catalog, table: str, changes: Sequence[Change]
) -> Catalog:
    """Apply all ``changes`` to one table and return the updated catalog."""
    inserts = _get_effect_rows(changes, Insert)
    updates = _get_effect_rows(changes, Update)
    deletes = [change for change in changes if isinstance(change.effect, Delete)]
    new_rows = [apply_insert_defaults(table, df, "request_ts") for df in inserts]
    for effect, classified_df in (
        change for change in deletes if not change.effect.by_key
    ):
        delete_events, join_keys = effect.rows(classified_df), list(effect.values)
        catalog = delete_from(catalog, table, delete_events.select(*join_keys))
        new_rows = [
            _exclude_deleted_inserts(rows, delete_events, join_keys)
            for rows in new_rows
        ]
    if new_rows:
        catalog = catalog.with_rows(
            table, union_all(new_rows).select(*TABLES[table].columns)
        )

    if key_deletes := _get_effect_rows(
        (change for change in deletes if change.effect.by_key), Delete
    ):
        catalog = delete_from(
            catalog, table, union_all(key_deletes).select(TABLES[table].key)
        )
    if updates:
        catalog = update_table(catalog, table, union_all(updates))
    return catalog


def _exclude_deleted_inserts(
    inserts: DataFrame, deletes: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    latest_deletes = deletes.groupBy(*join_keys).agg(F.expr("max(request_id) AS _gone"))
    return (
        lookup(inserts, latest_deletes, join_keys)
        .where("(_gone > request_id) IS NOT TRUE")
        .drop("_gone")
    )


def _get_effect_rows(
    changes: Iterable[Change], effect_type: type[Effect]
) -> list[DataFrame]:
    return [
        effect.rows(classified_df)
        for effect, classified_df in changes
        if isinstance(effect, effect_type)
    ]
