"""Report queries over a catalogue folder, covering all departments unless one is specified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.reports import access, audiences, storage
from grantbook.sources.catalog import Catalog


def employee_access_view(spark: SparkSession, folder: str) -> DataFrame:
    """Count grants per employee and register the result as a temporary view of the same name."""
    report = access.access_by_employee(Catalog.open(spark, folder))
    report.createOrReplaceTempView("employee_access_view")
    return report


def resource_access_view(spark: SparkSession, folder: str) -> DataFrame:
    """Count grants per document and register the result as a temporary view of the same name."""
    report = access.access_by_resource(Catalog.open(spark, folder))
    report.createOrReplaceTempView("resource_access_view")
    return report


def grants_issued_by_employee(
    spark: SparkSession, folder: str, department_id: int | None = None
) -> DataFrame:
    """Count the grants issued by each employee."""
    return access.grants_issued(Catalog.open(spark, folder), department_id)


def cross_department_grants(
    spark: SparkSession, folder: str, department_id: int | None = None
) -> DataFrame:
    """Count cross-department grants by source and target department."""
    return access.grants_across_departments(Catalog.open(spark, folder), department_id)


def employees_with_many_grants(
    spark: SparkSession, folder: str, department_id: int | None = None
) -> DataFrame:
    """List the employees who hold more than three grants."""
    return access.heavy_holders(Catalog.open(spark, folder), department_id)


def opted_out_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the employees who opted out of grants, per department."""
    return access.opt_outs(Catalog.open(spark, folder))


def manager_team_access(spark: SparkSession, folder: str) -> DataFrame:
    """List each manager's team members with their grant counts."""
    return access.team_access(Catalog.open(spark, folder))


def top_shared_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's top three documents by distinct grantee count."""
    return access.get_most_shared_resources(Catalog.open(spark, folder))


def attachment_storage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum declared and stored attachment bytes by department and media type."""
    return storage.compute_storage_rollup(Catalog.open(spark, folder))


def approx_file_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 attachment sizes per media type."""
    return storage.estimate_size_quantiles(Catalog.open(spark, folder))


def approx_department_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct grantees for each department's documents."""
    return audiences.estimate_department_audience(Catalog.open(spark, folder))


def approx_rolling_active_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active employee counts over rolling 1-, 7- and 30-day windows."""
    return audiences.estimate_rolling_active_employees(Catalog.open(spark, folder))
