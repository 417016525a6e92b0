"""Recommend documents based on the access grants of an employee's colleagues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.plans.joins import build_agg_columns, lookup, mark_found, with_counts
from grantbook.plans.lineage import materialize
from grantbook.plans.ordering import with_row_number, top_n_per_group
from grantbook.sources.catalog import Catalog

_PAIR_KEY = ["employee_id", "resource_id"]

# An employee's latest document is held out only if they have more than this many.
_MIN_TRAINING_PAIRS = 3

_READERS_PER_SALT_BUCKET = 1000


def recommend(catalog: Catalog, count: int = 10, hold_out: bool = True) -> DataFrame:
    """Return the top ``count`` unseen documents per grantee, flagging hits on the holdout set.

    Teams share documents, so documents are ranked by popularity within the employee's department,
    with the company-wide ranking filling any remaining slots. Each ranking is scanned only deep
    enough to find ``count`` unseen documents for the employee, which avoids scoring every employee
    against the whole catalog.

    With ``hold_out``, each employee's latest document is excluded from training for evaluation.
    """
    pairs = _get_access_pairs(catalog)
    pairs = (
        _hold_out_latest(pairs)
        if hold_out
        else pairs.selectExpr("*", "false AS held_out")
    )
    training = pairs.where("NOT held_out")
    owned = catalog["resources"].selectExpr("owner_id AS employee_id", "resource_id")
    seen = training.select(_PAIR_KEY).unionByName(owned)
    employees = training.select("employee_id", "department_id").distinct()
    employees = with_counts(
        employees, seen, "employee_id", depth=f"count(*) + {int(count)}"
    )
    employees = materialize(employees)

    global_ranking = training.groupBy("resource_id").agg(F.expr("count(*) AS holders"))
    global_ranking = with_row_number(
        global_ranking, "rank", [], ["-holders", "resource_id"]
    )
    dept_ranking = (
        training.where("department_id IS NOT NULL")
        .groupBy("department_id", "resource_id")
        .agg(*build_agg_columns(colleagues="count(*)", last_id="max(first_id)"))
    )
    dept_ranking = with_row_number(
        dept_ranking, "rank", ["department_id"], ["-colleagues", "~last_id"]
    )

    dept_recs = materialize(
        _get_top_unseen_documents(
            employees, dept_ranking, ["department_id"], seen, count
        )
    )
    needs_fallback = with_counts(employees, dept_recs, "employee_id", filled="count(*)")
    needs_fallback = materialize(needs_fallback.where(f"filled < {int(count)}"))
    excluded = seen.unionByName(dept_recs.select(_PAIR_KEY))
    excluded = excluded.join(needs_fallback, "employee_id", "left_semi")
    fallback_recs = (
        _get_top_unseen_documents(needs_fallback, global_ranking, [], excluded, count)
        .join(needs_fallback, "employee_id")
        .selectExpr(*_PAIR_KEY, "int(filled + position) AS position")
    )
    top_recs = dept_recs.unionByName(fallback_recs).where(f"position <= {int(count)}")
    evaluated = mark_found(top_recs, pairs.where("held_out").select(_PAIR_KEY), "hit")
    return evaluated.select("employee_id", "position", "resource_id", "hit")


def _get_access_pairs(catalog: Catalog) -> DataFrame:
    """Return grantee-document pairs with their first grant id, excluding document owners."""
    return materialize(
        catalog["resource_access"]
        .groupBy(*_PAIR_KEY)
        .agg(F.expr("min(access_id) AS first_id"))
        .join(catalog["resources"].select("resource_id", "owner_id"), "resource_id")
        .where("employee_id != owner_id")
        .join(
            catalog["employees"].select("employee_id", "department_id"), "employee_id"
        )
        .drop("owner_id")
    )


def _hold_out_latest(pairs: DataFrame) -> DataFrame:
    latest = (
        pairs.groupBy("employee_id")
        .agg(*build_agg_columns(pairs="count(*)", first_id="max(first_id)"))
        .where(f"pairs > {_MIN_TRAINING_PAIRS}")
    )
    return materialize(mark_found(pairs, latest.select("first_id"), "held_out"))


def _get_top_unseen_documents(
    employees: DataFrame,
    ranking: DataFrame,
    group_cols: Sequence[str],
    seen: DataFrame,
    count: int,
) -> DataFrame:
    """Return each employee's top ``count`` ranked documents that are not in ``seen``.

    Only ranks up to the employee's ``depth`` are needed. The ranking is joined in blocks of
    increasing size to spread deep scans across tasks. Every employee reads the first blocks, so the
    join is salted (``lane``) to avoid skew, and each block is replicated to the buckets that need it.
    """
    join_cols = [*group_cols, "block", "lane"]
    num_buckets = employees.sparkSession.conf.get("spark.sql.shuffle.partitions")
    if group_cols:
        employees = lookup(
            employees, employees.groupBy(*group_cols).count(), group_cols, "inner"
        )
        num_buckets = f"least(ceil(count / {_READERS_PER_SALT_BUCKET}), {num_buckets})"
    salted = employees.selectExpr(
        "*",
        f"pmod(xxhash64(employee_id), {num_buckets}) AS lane",
        "explode(sequence(1L, floor(sqrt(depth)))) AS block",
    )
    ranking = ranking.selectExpr("*", "floor(sqrt(rank)) AS block")
    # Force a sort-merge join: Spark's size estimate ignores the explode and could pick a broadcast.
    replicated = ranking.join(
        salted.select(join_cols).distinct().hint("merge"), join_cols[:-1]
    )
    candidates = salted.hint("merge").join(replicated, join_cols).where("rank <= depth")
    candidates = candidates.join(seen, _PAIR_KEY, "left_anti")
    return top_n_per_group(candidates, ["employee_id"], ["rank"], count).select(
        *_PAIR_KEY, "position"
    )
