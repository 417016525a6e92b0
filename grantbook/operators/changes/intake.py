"""Batch preparation: deduplicate requests, split them by procedure and reserve ids for inserts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook import errors
from grantbook.functions.text import quoted
from grantbook.operators.changes.procedure import Procedure, Update
from grantbook.plans.concurrency import run_in_parallel
from grantbook.plans.joins import build_agg_columns, union_all
from grantbook.plans.lineage import materialize, materialize_with_metrics
from grantbook.plans.ordering import with_running_values
from grantbook.schema import REFERENCES
from grantbook.sources.catalog import RESERVED_IDS, Catalog
from grantbook.sources.requests import select_requests, filter_unprocessed


@dataclass(frozen=True)
class PreparedRequests:
    """Requests by procedure, upper bounds on their counts, and reserved id ranges by table.

    ``reserved_ids`` holds the ``new_id`` of every request that has one. ``refusals`` holds the
    outcomes of requests rejected before validation.
    """

    calls: Mapping[Procedure, DataFrame]
    counts: Mapping[Procedure, int]
    issued: Mapping[str, range]
    reserved_ids: DataFrame
    refusals: Sequence[DataFrame]

    @property
    def size(self) -> int:
        return sum(self.counts.values())


def prepare_requests(
    catalog: Catalog,
    requests: DataFrame,
    procedures: Sequence[Procedure],
    chained: bool,
) -> PreparedRequests:
    """Select the requests not yet processed in ``catalog`` and reserve their ids.

    In ``request_id`` order, each distinct request reserves a table's next id for every row it may
    insert. Unused ids leave gaps, as with a database sequence. An id therefore depends only on
    earlier requests, not on validation results, later requests or batch boundaries.
    """
    ref_columns = [
        f"{name}_ref"
        for name in REFERENCES
        if chained and f"{name}_ref" in requests.columns
    ]
    arguments = dict.fromkeys(
        name for procedure in procedures for name in procedure.arguments
    )
    delivered = select_requests(
        filter_unprocessed(catalog, requests),
        [procedure.operation for procedure in procedures],
        *("operation", "request_ts", *arguments, *ref_columns),
    )
    # Also track the last id of tables with deletes, so that a deleted id is never reused.
    tables = [
        e.table for p in procedures for e in p.effects if not isinstance(e, Update)
    ]
    (queue, counts, id_counts), last_ids = run_in_parallel(
        [
            partial(_build_request_queue, delivered, procedures),
            partial(catalog.last_ids, tables),
        ]
    )

    new_id_exprs = {
        procedure: _build_new_id_exprs(procedure, last_ids) for procedure in procedures
    }
    reserved_id_expr = _case_by_operation(
        {p: exprs.get("new_id", "bigint(NULL)") for p, exprs in new_id_exprs.items()}
    )
    reserved_ids = queue.selectExpr(
        "request_id", "operation", f"{reserved_id_expr} AS reserved_id"
    ).dropna()
    rejections = []
    if ref_columns:
        previous_ids = [catalog[RESERVED_IDS]] if RESERVED_IDS in catalog else []
        resolved = _materialize_by_operation(
            _resolve_references(
                queue, union_all([*previous_ids, reserved_ids]), procedures
            )
        )
        queue, rejections = resolved.where("NOT _broken"), [
            _reject_bad_references(resolved.where("_broken"))
        ]

    requests_by_procedure = {
        procedure: queue.where(f"operation = '{procedure.operation}'").selectExpr(
            *("request_id", "request_ts", *procedure.argument_names),
            *(f"{expr} AS {name}" for name, expr in exprs.items()),
        )
        for procedure, exprs in new_id_exprs.items()
    }
    id_ranges = {
        t: range(last_id + 1, last_id + 1 + id_counts.get(t, 0))
        for t, last_id in last_ids.items()
    }
    return PreparedRequests(
        requests_by_procedure, counts, id_ranges, reserved_ids, rejections
    )


def _build_request_queue(
    delivered: DataFrame, procedures: Sequence[Procedure]
) -> tuple[DataFrame, dict[Procedure, int], dict[str, int]]:
    """Return deduplicated requests, request counts by procedure and reserved id counts by table.

    Column ``_<table>`` is the running total of reserved ids, including the current request's.
    """
    inserts_by_procedure = {
        p: Counter(insert.table for insert in p.inserts) for p in procedures
    }
    increments = {
        table: _case_by_operation(
            {
                p: str(inserts[table])
                for p, inserts in inserts_by_procedure.items()
                if inserts[table]
            },
            "0",
        )
        for table in sorted(set().union(*inserts_by_procedure.values()))
    }
    count_exprs = {
        p.operation: f"count_if(operation = {quoted(p.operation)})" for p in procedures
    }
    requests, metrics = materialize_with_metrics(delivered.distinct(), **count_exprs)
    counts = {p: metrics[p.operation] for p in procedures}
    id_counts = {
        table: sum(
            inserts[table] * counts[p] for p, inserts in inserts_by_procedure.items()
        )
        for table in increments
    }
    if increments:
        totals = {f"_{table}": expr for table, expr in increments.items()}
        row_count = sum(counts.values())
        requests = with_running_values(
            requests, [], ["request_id"], totals=totals, written_rows=row_count
        )
    return (
        (
            _materialize_by_operation(requests)
            if increments and len(procedures) > 1
            else requests
        ),
        counts,
        id_counts,
    )


def _materialize_by_operation(requests: DataFrame) -> DataFrame:
    """Sort partitions by operation and materialize, so scans can skip other operations' pages."""
    return materialize(requests.sortWithinPartitions("operation"))


def _build_new_id_exprs(
    procedure: Procedure, last_ids: Mapping[str, int]
) -> dict[str, str]:
    """Return the SQL id expression for each insert of ``procedure``, keyed by request column."""
    remaining_inserts = Counter(insert.table for insert in procedure.inserts)
    id_exprs = {}
    for insert in procedure.inserts:
        remaining_inserts[insert.table] -= 1
        offset = last_ids[insert.table] - remaining_inserts[insert.table]
        id_exprs[insert.new_id] = f"{offset} + _{insert.table}"
    return id_exprs


def _resolve_references(
    queue: DataFrame, reserved_ids: DataFrame, procedures: Sequence[Procedure]
) -> DataFrame:
    """Resolve each reference to its reserved id, overriding any literal value for that argument.

    If the referenced request is rejected, its id matches no row, which validation later detects.
    A request is flagged ``_broken`` if an argument of its procedure references anything other than
    an earlier request that inserts the expected entity type.
    """
    names = [name for name in REFERENCES if {name, f"{name}_ref"} <= {*queue.columns}]
    if not names:
        return queue.withColumn("_broken", F.lit(False))

    def build_stack_row(name: str) -> str:
        consumer_ops = ", ".join(
            quoted(p.operation) for p in procedures if name in p.argument_names
        )
        producer_ops = ", ".join(map(quoted, REFERENCES[name]))
        return f"'{name}', array({producer_ops}), IF(operation IN ({consumer_ops}), {name}_ref, NULL)"

    unpivot_expr = f"stack({len(names)}, {', '.join(map(build_stack_row, names))}) AS (argument, makers, ref)"
    id_exprs = {
        f"_{name}": f"max(IF(argument = '{name}', reserved_id, NULL))" for name in names
    }
    has_invalid_ref = (
        "bool_or((ref < request_id AND array_contains(makers, operation)) IS NOT TRUE)"
    )
    resolved_ids = (
        queue.selectExpr("request_id", unpivot_expr)
        .where("ref IS NOT NULL")
        .join(reserved_ids.withColumnRenamed("request_id", "ref"), "ref", "left")
        .groupBy("request_id")
        .agg(*build_agg_columns(**id_exprs, _broken=has_invalid_ref))
    )
    resolved_columns = {name: F.coalesce(f"_{name}", name) for name in names}
    # Requests without references skip the join to avoid being shuffled.
    has_ref = " OR ".join(f"{name}_ref IS NOT NULL" for name in names)
    resolved = (
        queue.where(has_ref)
        .join(resolved_ids, "request_id", "left")
        .withColumns(resolved_columns)
    )
    return union_all(
        [resolved.drop(*id_exprs), queue.where(f"NOT ({has_ref})")]
    ).fillna(False, "_broken")


def _reject_bad_references(requests: DataFrame) -> DataFrame:
    return requests.selectExpr(
        "request_id",
        "operation",
        "false AS accepted",
        f"{quoted(errors.BAD_REFERENCE.code)} AS error_code",
        f"{quoted(errors.BAD_REFERENCE.message)} AS error_message",
    )


def _case_by_operation(values: Mapping[Procedure, str], otherwise: str = "NULL") -> str:
    branches = (
        f"WHEN '{procedure.operation}' THEN {value}"
        for procedure, value in values.items()
    )
    return f"CASE operation {' '.join(branches)} ELSE {otherwise} END"
