"""Attachment storage usage reports for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.text import MEDIA_TYPE
from grantbook.operators.staff import get_department_resources
from grantbook.plans.joins import build_agg_columns
from grantbook.sources.catalog import Catalog

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def compute_storage_rollup(catalog: Catalog) -> DataFrame:
    """Sum declared and stored bytes by owning department and media type, with all subtotals.

    File sizes are computed and pre-aggregated per document at scan time to avoid shuffling content.
    """
    measures = {
        "files": "count(*)",
        "stated_bytes": "sum(file_size)",
        "stored_bytes": "sum(coalesce(octet_length(file_content), 0))",
        "size_mismatches": "count_if(octet_length(file_content) != file_size)",
    }
    per_document = (
        catalog["resource_files"]
        .selectExpr("*", f"{MEDIA_TYPE} AS media_type")
        .groupBy("resource_id", "media_type")
        .agg(*build_agg_columns(**measures))
    )
    owner_departments = get_department_resources(catalog).select(
        "resource_id", "department_id"
    )
    level = """CASE grouping_id() WHEN 0 THEN 'department_type' WHEN 1 THEN 'department'
                                  WHEN 2 THEN 'type' ELSE 'all' END"""
    return (
        per_document.join(owner_departments, "resource_id", "left")
        .cube("department_id", "media_type")
        .agg(
            *build_agg_columns(
                grouping_level=level, **{name: f"sum({name})" for name in measures}
            )
        )
        .select("grouping_level", "department_id", "media_type", *measures)
    )


def estimate_size_quantiles(catalog: Catalog) -> DataFrame:
    """Estimate p50, p90 and p99 of declared file sizes per media type, excluding negative sizes."""
    quantiles_expr = (
        f"approx_percentile(file_size, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        catalog["resource_files"]
        .where("file_size >= 0")
        .selectExpr(f"{MEDIA_TYPE} AS media_type", "file_size")
        .groupBy("media_type")
        .agg(
            *build_agg_columns(
                files="count(*)", max_size="max(file_size)", sizes=quantiles_expr
            )
        )
        .selectExpr(
            "* EXCEPT (sizes)", "sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99"
        )
    )
