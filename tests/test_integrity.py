"""Test ID assignment, defaults and constraints for directly loaded rows."""

from datetime import datetime

from grantbook.operators.integrity.constraints import find_constraint_violations
from grantbook.operators.integrity.rows import apply_insert_defaults, assign_ids
from tests.support.tables import NOW, tuples

PAST_TIMESTAMP = datetime(2020, 5, 5)
NOW_SQL_LITERAL = f"TIMESTAMP_NTZ '{NOW}'"


def test_assign_ids_preserves_supplied_ids_and_fills_nulls_consecutively(
    spark, as_on_a_cluster
):
    df = spark.range(60).selectExpr("id AS turn", "IF(id % 3 = 0, -id, NULL) AS key")
    keys = [key for _, key in sorted(tuples(assign_ids(df, "key", 100, ["turn"])))]
    assert keys[::3] == list(range(0, -60, -3))
    assert [key for key in keys if key > 0] == list(range(101, 141))


def test_defaults_apply_to_omitted_columns_but_not_explicit_nulls(spark):
    omitted_df = spark.sql("SELECT '' AS first_name")
    null_df = spark.sql("SELECT ' ' AS first_name, CAST(NULL AS int) AS allow_access")
    columns = ["first_name", "allow_access"]
    assert tuples(
        apply_insert_defaults("employees", omitted_df, NOW_SQL_LITERAL), *columns
    ) == [(None, 1)]
    assert tuples(
        apply_insert_defaults("employees", null_df, NOW_SQL_LITERAL), *columns
    ) == [(" ", None)]


def test_supplied_created_at_is_preserved_for_versions_but_not_resources(spark):
    df = spark.sql(f"SELECT TIMESTAMP_NTZ '{PAST_TIMESTAMP}' AS created_at")
    assert tuples(
        apply_insert_defaults("resources", df, NOW_SQL_LITERAL), "created_at"
    ) == [(NOW,)]
    versions_df = apply_insert_defaults("resource_versions", df, NOW_SQL_LITERAL)
    assert tuples(versions_df, "created_at") == [(PAST_TIMESTAMP,)]


def test_tag_names_must_be_unique_and_have_stricter_length_limit(spark, catalog_of):
    catalog = catalog_of(catalog_terms=[(1, "tag", "red"), (2, "category", "blue")])
    terms = [("tag", "red"), ("tag", "blue"), ("category", "blue")]
    terms += [("tag", "x" * 51), ("category", "x" * 51)]
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(terms)], ["request_id", "kind", "name"]
    )
    violations_df = find_constraint_violations(catalog, "catalog_terms", df)
    assert sorted(tuples(violations_df, "request_id", "violation")) == [
        (0, "DUPLICATE_KEY"),
        (3, "VALUE_TOO_LARGE"),
    ]
