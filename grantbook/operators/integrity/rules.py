"""Validate a DataFrame of requests against an ordered list of rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook import errors
from grantbook.functions.text import quoted
from grantbook.plans.joins import lookup
from grantbook.plans.lineage import materialize
from grantbook.schema import TABLES

ACCEPTED = "error_code IS NULL"
REJECTED = "error_code IS NOT NULL"


class Rule(NamedTuple):
    """A SQL condition that must be true, and the error to report if it is false or null."""

    must_hold: str
    refusal: errors.ErrorCode


def build_column_rules(table: str, *columns: str, **aliases: str) -> list[Rule]:
    """Build the NOT NULL and size limit rules for values to be written to ``table``.

    ``columns`` have the same name in the request. ``aliases`` maps others to their request column.
    """
    column_map = {name: name for name in columns} | aliases
    fields = [(TABLES[table].field(name), value) for name, value in column_map.items()]
    not_null_checks = [
        f"{value} IS NOT NULL" for field, value in fields if field.required
    ]
    size_checks = [
        check for field, value in fields if (check := field.within_limit(value))
    ]
    checks = [(not_null_checks, errors.NOT_NULL), (size_checks, errors.VALUE_TOO_LARGE)]
    return [
        Rule(" AND ".join(conditions), error)
        for conditions, error in checks
        if conditions
    ]


def first_failure_expr(rules: Sequence[Rule], error_field: str = "code") -> str:
    """Build SQL for the ``code`` or ``message`` of the first failed rule, or null if all pass."""
    if not rules:
        return "CAST(NULL AS string)"
    branches = (
        f"WHEN ({rule.must_hold}) IS NOT TRUE THEN {quoted(getattr(rule.refusal, error_field))}"
        for rule in rules
    )
    return f"CASE {' '.join(branches)} END"


def classify_requests(requests: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``error_code`` and ``error_message`` from the first failed rule, or null if accepted."""
    return requests.selectExpr(
        "*",
        f"{first_failure_expr(rules, 'code')} AS error_code",
        f"{first_failure_expr(rules, 'message')} AS error_message",
    )


def classify_first_wins(
    requests: DataFrame, key_cols: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Classify requests where at most one per key can succeed.

    Rules can reference the ``taken`` column, which is true if an earlier request claimed the key.
    The first request to pass all rules claims it, so an invalid request never blocks a later one.
    """
    is_valid = f"{first_failure_expr(rules)} IS NULL"
    return classify_requests(mark_key_taken(requests, key_cols, is_valid), rules)


def mark_key_taken(
    requests: DataFrame, key_cols: Sequence[str], condition: str
) -> DataFrame:
    """Add ``taken``: whether an earlier request with the same key satisfies ``condition``.

    ``condition`` is evaluated with ``taken`` set to false. The earliest request is found with an
    aggregation instead of a window, so this scales to heavily skewed keys.
    """
    requests = materialize(requests).selectExpr("*", "false AS taken")
    earliest = (
        requests.where(condition)
        .groupBy(*key_cols)
        .agg(F.expr("min(request_id) AS _winner"))
    )
    joined = lookup(requests, earliest, key_cols)
    return joined.withColumn("taken", F.expr("(_winner < request_id) IS TRUE")).drop(
        "_winner"
    )


def build_outcomes(
    classified: DataFrame, operation: str, entity_id_expr: str
) -> DataFrame:
    """Build one outcome row per request, with ``entity_id`` set only for accepted requests."""
    return classified.selectExpr(
        "request_id",
        f"{quoted(operation)} AS operation",
        f"{ACCEPTED} AS accepted",
        "error_code",
        "error_message",
        f"IF({ACCEPTED}, {entity_id_expr}, NULL) AS entity_id",
    )


def build_response(classified: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id``, ``error_code`` and ``columns``, nulling ``columns`` if rejected."""
    output_exprs = (f"IF({ACCEPTED}, {name}, NULL) AS {name}" for name in columns)
    return classified.selectExpr("request_id", "error_code", *output_exprs)
