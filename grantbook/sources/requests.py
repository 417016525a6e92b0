"""The request log: one row per delivery of a client request, ordered by ``request_id``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from grantbook.functions.text import quoted
from grantbook.plans.joins import anti_join_history
from grantbook.schema import CHAINED_REQUESTS_DDL, REQUESTS_DDL
from grantbook.sources.catalog import OUTCOMES, Catalog


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``requests.parquet`` from ``folder`` with its declared schema."""
    return spark.read.schema(REQUESTS_DDL).parquet(f"{folder}/requests.parquet")


def read_chained_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``chained_requests.parquet``: calls that may take an id from the result of an earlier one."""
    return spark.read.schema(CHAINED_REQUESTS_DDL).parquet(
        f"{folder}/chained_requests.parquet"
    )


def select_requests(
    requests: DataFrame, operations: str | Iterable[str], *arguments: str
) -> DataFrame:
    """Select ``request_id`` and ``arguments`` for the given operations, keeping duplicates.

    Each argument is a column name or an aliased SQL expression. Empty strings become null.
    """
    operation_names = [operations] if isinstance(operations, str) else operations
    string_columns = {name for name, dtype in requests.dtypes if dtype == "string"}
    columns = [
        f"nullif({name}, '') AS {name}" if name in string_columns else name
        for name in arguments
    ]
    filtered = requests.where(
        f"operation IN ({', '.join(map(quoted, operation_names))})"
    )
    return filtered.selectExpr("request_id", *columns)


def calls(
    requests: DataFrame, operations: str | Iterable[str], *arguments: str
) -> DataFrame:
    """Like :func:`select_requests`, but deduplicate redelivered requests."""
    return select_requests(requests, operations, *arguments).distinct()


def filter_unprocessed(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return the requests with no outcome in ``catalog``, so that none is applied twice."""
    return anti_join_history(requests, catalog[OUTCOMES], "request_id")


def employee_rows(requests: DataFrame) -> DataFrame:
    """Return the ``insert_employee`` requests, using the target table's column names."""
    return calls(
        requests,
        "insert_employee",
        "request_ts",
        "employee_id",
        "first_name",
        "last_name",
        "department_id",
        "row_ts AS created_at",
    )


def grant_rows(requests: DataFrame) -> DataFrame:
    """Return the ``insert_grant`` requests, using the target table's column names."""
    return calls(
        requests,
        "insert_grant",
        "request_ts",
        "access_id",
        "resource_id",
        "employee_id",
        "actor_id AS granted_by",
        "row_ts AS granted_at",
        "flag AS is_manager_granted",
    )
