"""Jobs that load an export into a consistent snapshot and compact snapshots for faster reads."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.operators.integrity.validation import validate_catalog
from grantbook.operators.reports.views import register_views
from grantbook.plans.joins import build_agg_columns, union_all
from grantbook.schema import TABLES
from grantbook.sources.catalog import OUTCOMES, Catalog
from grantbook.sources.layouts import BucketedLayout

QUARANTINE = "rejected_rows"

_JSON_OPTIONS = """map('timestampNTZFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""

# Common filter columns per table. Sorting by them enables data skipping via Parquet statistics.
_ACCESS_PATHS = {
    "employees": ["department_id"],
    "resources": ["owner_id", "created_at"],
    "resource_access": ["employee_id", "resource_id"],
    "access_restrictions": ["employee_id"],
    "resource_versions": ["resource_id", "version_number"],
    "resource_terms": ["kind", "term_id"],
    "resource_comments": ["resource_id"],
    "resource_files": ["resource_id"],
    "audit_logs": ["performed_at"],
    OUTCOMES: ["request_id"],
}

# Most reports count grants by grantee and join to employees, so both are bucketed on the join key.
_BUCKET_SORT_COLUMNS = {
    "employees": ["employee_id"],
    "resource_access": ["employee_id", "resource_id", "access_id"],
}
GRANTS_PER_BUCKET = 4_000_000
_MIN_BUCKETS, _MAX_BUCKETS = 8, 100_000

# Each bucket is processed by one task, so none may exceed this multiple of the expected size.
_MAX_BUCKET_SKEW = 2


def load_catalog_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load an export into a snapshot that satisfies all column limits and foreign keys.

    Tables are exported sequentially, so some rows are orphaned. These rows and their dependents are
    quarantined in ``rejected_rows`` with a reason and their values as JSON. The loaded tables are
    registered as temporary views. Returns each table's row counts and maximum id.
    """
    export = Catalog.open(spark, folder)
    valid, rejected = validate_catalog(export)
    quarantine_df = union_all(
        _to_quarantine_rows(name, df) for name, df in rejected.items()
    )
    snapshot = valid.with_rows(QUARANTINE, quarantine_df).with_last_ids(
        export.last_ids(TABLES)
    )
    snapshot = snapshot.save(output, "load_catalog_snapshot")
    register_views(snapshot)
    return _control_totals(export, snapshot)


def compact_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compact a catalog into one self-contained snapshot, sorted by common filter columns.

    A snapshot references unchanged tables in place and accumulates one part per batch. The
    compacted snapshot does not depend on older folders. Returns the number of rows written to each
    stored table.

    Grants and employees are bucketed by employee, unless grants are so skewed that one bucket would
    be a straggler in every report. Reports can then aggregate and join them without a shuffle until
    either table changes.
    """
    catalog = Catalog.open(spark, folder)
    catalog = catalog.with_last_ids(catalog.last_ids(TABLES))
    layouts = _bucket_layouts(catalog["resource_access"])
    for name in catalog.stored.parts:
        # Sort by the primary key last so a hot document's rows still spread across many files.
        sort_cols = _ACCESS_PATHS.get(name, []) + (
            [TABLES[name].key] if name in TABLES else []
        )
        df = (
            catalog[name].orderBy(sort_cols)
            if sort_cols and name not in layouts
            else catalog[name]
        )
        catalog = catalog.with_table(name, df)
    compacted = catalog.save(output, "compact_snapshot", layouts)
    return union_all(
        compacted[name].selectExpr(
            f"'{name}' AS table_name", "count(*) AS rows_written"
        )
        for name in TABLES
    )


def _bucket_layouts(grants: DataFrame) -> dict[str, BucketedLayout]:
    num_grants = grants.count()
    num_buckets = min(
        max(ceil(num_grants / GRANTS_PER_BUCKET), _MIN_BUCKETS), _MAX_BUCKETS
    )
    bucket_sizes = grants.groupBy(
        F.expr(f"pmod(hash(employee_id), {num_buckets})")
    ).count()
    max_bucket_size = bucket_sizes.agg(F.max("count")).first()[0] or 0
    if max_bucket_size > _MAX_BUCKET_SKEW * max(
        num_grants / num_buckets, GRANTS_PER_BUCKET
    ):
        return {}
    return {
        name: BucketedLayout(num_buckets, cols)
        for name, cols in _BUCKET_SORT_COLUMNS.items()
    }


def _to_quarantine_rows(table: str, rejected_df: DataFrame) -> DataFrame:
    schema = TABLES[table]
    return rejected_df.selectExpr(
        f"'{table}' AS table_name",
        f"{schema.key} AS row_id",
        "error_code",
        "error_message",
        f"to_json(struct({', '.join(schema.columns)}), {_JSON_OPTIONS}) AS row",
    )


def _control_totals(export: Catalog, snapshot: Catalog) -> DataFrame:
    """Count the rows read, loaded and rejected per table in one pass over the key columns."""
    table_names = F.explode(F.lit(list(TABLES))).alias("table_name")
    dfs = [export.spark.range(1).select(table_names)]
    for name, table in TABLES.items():
        dfs.append(
            export[name].selectExpr(
                f"'{name}' AS table_name", f"{table.key} AS read_id"
            )
        )
        dfs.append(
            snapshot[name].selectExpr(f"'{name}' AS table_name", "true AS loaded")
        )
    aggregations = build_agg_columns(
        rows_read="count(read_id)",
        rows_loaded="count(loaded)",
        rows_rejected="count(read_id) - count(loaded)",
        last_id="coalesce(max(read_id), 0)",
    )
    return union_all(dfs).groupBy("table_name").agg(*aggregations)
