"""Jobs that publish reports and exports. Each rerun replaces the previously committed output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.lookups.documents import build_document_records
from grantbook.operators.reports import access
from grantbook.operators.reports.views import REPORT_VIEWS
from grantbook.operators.reviews.periods import build_access_periods
from grantbook.plans.joins import union_all
from grantbook.sources.catalog import Catalog
from grantbook.sources.output import OutputFolder

# Report name -> (builder function, column summed for the control total).
ACCESS_REPORTS = {
    "employee_access_view": (access.access_by_employee, "access_count"),
    "resource_access_view": (access.access_by_resource, "access_count"),
    "grants_issued_by_employee": (access.grants_issued, "granted_access_count"),
    "cross_department_grants": (access.grants_across_departments, "access_count"),
    "employees_with_many_grants": (access.heavy_holders, "access_count"),
    "opted_out_by_department": (access.opt_outs, "restricted_employees_count"),
    "manager_team_access": (access.team_access, "access_count"),
}


def publish_access_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all seven access reports, each sorted and in its own folder.

    Also registers the two access views as temporary views. Returns each report's row count and
    control total, computed from the written files.
    """
    catalog = Catalog.open(spark, folder)
    reports = {name: build(catalog) for name, (build, _) in ACCESS_REPORTS.items()}
    for name in REPORT_VIEWS:
        reports[name].createOrReplaceTempView(name)
    manifest = OutputFolder(spark, output).commit(
        replace=reports, job="publish_access_reports"
    )
    return union_all(
        manifest.read(name).selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"coalesce(sum({column}), 0) AS total",
        )
        for name, (_, column) in ACCESS_REPORTS.items()
    )


def resource_catalog_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the ``documents`` table for external systems: one denormalized record per document."""
    records = build_document_records(Catalog.open(spark, folder))
    target = OutputFolder(spark, output)
    manifest = target.commit(
        replace={"documents": records}, job="resource_catalog_export"
    )
    return manifest.read("documents")


def build_access_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the ``access_history`` table of access periods per employee and document.

    The table is rebuilt from the stored grants, using the audit log for deleted grants. Auditors
    can query it with ``periods.filter_overlapping_periods`` to find who had access when.
    """
    history = {"access_history": build_access_periods(Catalog.open(spark, folder))}
    manifest = OutputFolder(spark, output).commit(
        replace=history, job="build_access_history"
    )
    return manifest.read("access_history")
