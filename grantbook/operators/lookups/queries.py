"""Lookup queries over the catalogue in a folder.

Given an id or search filters, each query returns only the matching results. Otherwise it runs over
the whole catalogue, or over all logged requests for the operation of the same name.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantbook.operators.lookups import (
    directory,
    documents,
    predicates,
    routines,
    search,
)
from grantbook.operators.reports.views import registered
from grantbook.schema import REQUESTS_DDL
from grantbook.sources.catalog import Catalog
from grantbook.sources.requests import calls, select_requests, read_requests


def get_department_info(
    spark: SparkSession, folder: str, department_id: int | None = None
) -> DataFrame:
    """Return each department with its manager."""
    return directory.department_info(Catalog.open(spark, folder), department_id)


def get_employees_list(spark: SparkSession, folder: str) -> DataFrame:
    """List employees with their department names."""
    return directory.list_employees(Catalog.open(spark, folder))


def get_employee_details(
    spark: SparkSession, folder: str, employee_id: int | None = None
) -> DataFrame:
    """Return each requested employee's profile, or an error for an unknown employee."""
    requests = _get_lookup_requests(
        spark, folder, "get_employee_details", employee_id=employee_id
    ).distinct()
    return directory.batch_get_employee_details(Catalog.open(spark, folder), requests)


def get_categories_list(spark: SparkSession, folder: str) -> DataFrame:
    """List categories with their resource counts."""
    return directory.list_categories(Catalog.open(spark, folder))


def get_category_resources(
    spark: SparkSession, folder: str, category_id: int | None = None
) -> DataFrame:
    """List the documents in each category, ranked newest first."""
    return documents.category_resources(Catalog.open(spark, folder), category_id)


def get_employee_resources(
    spark: SparkSession, folder: str, employee_id: int | None = None
) -> DataFrame:
    """List the documents owned by each requested employee."""
    requests = _get_lookup_requests(
        spark, folder, "get_employee_resources", employee_id=employee_id
    )
    return documents.batch_get_employee_resources(Catalog.open(spark, folder), requests)


def get_shared_resources(
    spark: SparkSession, folder: str, employee_id: int | None = None
) -> DataFrame:
    """List the documents shared with each requested employee."""
    requests = _get_lookup_requests(
        spark, folder, "get_shared_resources", employee_id=employee_id
    )
    return documents.batch_get_shared_resources(Catalog.open(spark, folder), requests)


def get_resource_versions(
    spark: SparkSession, folder: str, resource_id: int | None = None
) -> DataFrame:
    """List each document's versions with their authors, ranked latest first."""
    return documents.resource_versions(Catalog.open(spark, folder), resource_id)


def search_resources(
    spark: SparkSession,
    folder: str,
    search_text: str | None = None,
    category_id: int | None = None,
    tag_id: int | None = None,
    owner_id: int | None = None,
    created_from: datetime | None = None,
    created_to: datetime | None = None,
) -> DataFrame:
    """Return all hits for the given filters, or for every logged search if no filter is set."""
    filter_values = (
        search_text,
        category_id,
        tag_id,
        owner_id,
        created_from,
        created_to,
    )
    filters = dict(zip(search.FILTERS, filter_values))
    requests = _get_lookup_requests(
        spark, folder, "search_resources", **filters
    ).distinct()
    return search.run_searches(Catalog.open(spark, folder), requests)


def search_visible_resources(spark: SparkSession, folder: str) -> DataFrame:
    """For each logged search, return the first page of hits that the caller can access."""
    requests = calls(
        read_requests(spark, folder), "search_resources", "actor_id", *search.FILTERS
    )
    return search.run_visible_searches(Catalog.open(spark, folder), requests)


def register_sql_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Register the nine lookups as SQL table functions and compute their control totals.

    Each is called for every department, employee, document or category, and the search runs for
    "guide" in every category. Returns the row count and the minimum and maximum id per call.
    """
    with registered(Catalog.open(spark, folder)):
        return routines.compute_control_totals(spark)


def validate_request_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each request's department, employee and document exist."""
    catalog = Catalog.open(spark, folder)
    requests = read_requests(spark, folder)
    requests = predicates.validate_department(catalog, requests)
    requests = predicates.validate_employee(catalog, requests)
    requests = predicates.validate_resource(catalog, requests)
    flag_columns = ["department_exists", "employee_exists", "resource_exists"]
    return requests.select("request_id", "operation", *flag_columns).distinct()


def can_manage_access(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each logged check of whether one employee may manage another's access."""
    requests = calls(
        read_requests(spark, folder), "can_manage_access", "employee_id", "target_id"
    )
    return predicates.mark_can_manage(Catalog.open(spark, folder), requests)


def _get_lookup_requests(
    spark: SparkSession, folder: str, operation: str, **arguments: object
) -> DataFrame:
    """Return ``arguments`` as request 0, or the operation's logged requests if all are None."""
    if all(value is None for value in arguments.values()):
        return select_requests(read_requests(spark, folder), operation, *arguments)
    schema = StructType.fromDDL(REQUESTS_DDL)
    str_args = {
        name: None if value is None else str(value) for name, value in arguments.items()
    }
    columns = {
        name: F.lit(text).cast(schema[name].dataType) for name, text in str_args.items()
    }
    return spark.range(1).toDF("request_id").withColumns(columns)
