"""Tests that changed keys are matched to read dependencies with low per-row overhead."""

from grantbook.operators.changes.procedure import Delete
from grantbook.operators.changes.timeline import Change, MatchSpec, ReadDependency
from grantbook.operators.changes.worklist import _DependencyKeys
from tests.support.metrics import plan
from tests.support.tables import tuples


def test_int_and_bigint_keys_match_without_string_cast(spark):
    deletes_df = spark.range(7, 8).selectExpr(
        "1L AS request_id", "int(id) AS employee_id", "string(NULL) AS error_code"
    )
    dependency = ReadDependency(Delete, MatchSpec("employees", employee_id="actor_id"))
    dependency_keys = _DependencyKeys(inserts=[])
    key_expr = dependency_keys.asked(
        dependency, Change(Delete("employees", "employee_id"), deletes_df)
    )
    requests_df = spark.range(10).selectExpr("nullif(id, 3) AS actor_id")
    probes_df = requests_df.selectExpr("actor_id", f"{key_expr} AS topic")
    assert tuples(
        probes_df.join(dependency_keys.changed(), "topic"), "actor_id", "since"
    ) == [(7, 1)]
    assert "xxhash64" in plan(probes_df) and "as string" not in plan(probes_df)
