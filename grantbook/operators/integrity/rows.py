"""Insert, update and delete operations expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.plans.joins import lookup, union_all
from grantbook.plans.ordering import with_row_number
from grantbook.schema import TABLES
from grantbook.sources.catalog import Catalog
from grantbook.sources.edits import Edit


def assign_ids(
    df: DataFrame, key: str, last_id: int, order_by: Sequence[str]
) -> DataFrame:
    """Fill null ``key`` values with sequential ids after ``last_id``, ordered by ``order_by``."""
    numbered = with_row_number(df.where(f"{key} IS NULL"), "_number", [], order_by)
    with_ids = numbered.withColumn(key, F.expr(f"{last_id} + _number")).drop("_number")
    return df.where(f"{key} IS NOT NULL").unionByName(with_ids)


def apply_insert_defaults(table: str, df: DataFrame, now: str) -> DataFrame:
    """Apply the insert defaults of ``table`` to ``df``. ``now`` is a SQL expression.

    Empty strings become null and the creation timestamp is set. Missing columns get their default
    value, but explicit nulls are preserved. Columns outside the table schema pass through.
    """
    schema, input_cols = TABLES[table], df.columns
    exprs = []
    for field in schema.fields:
        if field.name not in input_cols:
            value = "NULL" if field.default is None else str(field.default)
        else:
            value = (
                f"nullif({field.name}, '')" if field.type == "string" else field.name
            )
        if field.name == schema.created_column:
            value = now if schema.restamps else f"coalesce({value}, {now})"
        exprs.append(f"CAST({value} AS {field.type}) AS {field.name}")
    return df.selectExpr(
        *(name for name in input_cols if name not in schema.columns), *exprs
    )


def touch_updated_at(df: DataFrame, condition: str, now: str) -> DataFrame:
    """Set ``updated_at`` to ``now`` on rows matching ``condition``, if the column exists."""
    if "updated_at" not in df.columns:
        return df
    return df.withColumn("updated_at", F.expr(f"IF({condition}, {now}, updated_at)"))


def get_latest_changes(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the change with the highest ``request_id`` for each key."""
    value_cols = ", ".join(name for name in changes.columns if name not in key_cols)
    latest = changes.groupBy(*key_cols).agg(
        F.expr(f"max_by(struct({value_cols}), request_id) AS latest")
    )
    return latest.select(*key_cols, "latest.*")


def update_rows(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge the latest change for each key into ``df``, ignoring unmatched keys.

    ``changes`` contains ``request_id``, ``request_ts``, ``key`` and the columns to set. Nulls
    overwrite existing values. ``updated_at`` is refreshed on matched rows even if no value changes.
    """
    update_cols = [
        name
        for name in changes.columns
        if name not in ("request_id", "request_ts", key)
    ]
    latest = get_latest_changes(changes, [key]).selectExpr(
        key,
        "request_id",
        "request_ts",
        *(f"{name} AS _new_{name}" for name in update_cols),
    )
    is_matched = "request_id IS NOT NULL"
    merged = df.join(latest, key, "left").withColumns(
        {name: F.expr(f"IF({is_matched}, _new_{name}, {name})") for name in update_cols}
    )
    return touch_updated_at(merged, is_matched, "request_ts").select(*df.columns)


def delete_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove rows from ``df`` with an anti-join on all columns of ``keys``."""
    return lookup(df, keys.distinct(), keys.columns, "left_anti").select(*df.columns)


def update_table(catalog: Catalog, table: str, changes: DataFrame) -> Catalog:
    """Apply :func:`update_rows` to a stored table. Saving rewrites files with a changed key."""
    key = TABLES[table].key
    edit = Edit(changes.select(key), lambda df: update_rows(df, changes, key))
    return catalog.with_edit(table, edit)


def delete_from(catalog: Catalog, table: str, keys: DataFrame) -> Catalog:
    """Apply :func:`delete_rows` to a stored table. Saving rewrites files with a matching row."""
    return catalog.with_edit(table, Edit(keys, lambda df: delete_rows(df, keys)))


def find_first_matching_request(
    table: str, df: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the rows matched by any request, each with its lowest matching ``request_id``.

    ``requests`` contains ``request_id``, the table's primary key and two other table columns. A
    request matches on all of its non-null values, and matches nothing if all three are null.
    Each lookup pattern uses a separate equi-join, because a single "null or equal" join would
    compare every row with every request.
    """
    key = TABLES[table].key
    first_col, second_col = (
        name for name in requests.columns if name not in ("request_id", key)
    )
    columns = [key, first_col, second_col]
    df = df.select(*columns)
    deduped = requests.groupBy(*columns).agg(F.expr("min(request_id) AS request_id"))

    by_key = deduped.selectExpr(
        key, f"{first_col} AS _first", f"{second_col} AS _second", "request_id"
    )
    values_match = (
        f"(_first = {first_col}) IS NOT FALSE AND (_second = {second_col}) IS NOT FALSE"
    )
    matches = [df.join(by_key, key).where(values_match)]
    for join_cols in ([first_col, second_col], [first_col], [second_col]):
        others_null = " AND ".join(
            f"{name} IS NULL" for name in columns if name not in join_cols
        )
        keys = deduped.where(others_null).select(*join_cols, "request_id")
        matches.append(lookup(df, keys, join_cols, "inner"))
    return (
        union_all(matches)
        .groupBy(*columns)
        .agg(F.expr("min(request_id) AS request_id"))
    )
