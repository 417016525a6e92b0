"""Jobs for requests that modify multiple tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.changes.batch import run_batch
from grantbook.operators.changes.organisation import open_department
from grantbook.operators.changes.publishing import publish_document
from grantbook.operators.integrity.rules import ACCEPTED, build_response
from grantbook.operators.lookups.search import search
from grantbook.plans.joins import mark_found


def open_departments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Create the requested departments and add the first employee to each."""
    results = run_batch(spark, folder, output, requests, open_department).verdicts[
        open_department
    ]
    employee_added = f"{ACCEPTED} AND employee_error IS NULL"
    return results.selectExpr(
        "request_id",
        "error_code AS department_error",
        "employee_error",
        f"int({ACCEPTED}) + int({employee_added}) AS rows_added",
        f"IF({ACCEPTED}, new_id, NULL) AS new_department_id",
        f"IF({employee_added}, new_employee_id, NULL) AS new_employee_id",
    )


def publish_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
    search_text: str = "guide",
) -> DataFrame:
    """Publish documents with an initial version, a category and a tag.

    Then searches the saved catalog and sets ``found`` for documents that match ``search_text``.
    """
    batch = run_batch(spark, folder, output, requests, publish_document)
    hits = search(batch.catalog, search_text).select("resource_id")
    results = mark_found(batch.verdicts[publish_document], hits, "found")
    results = results.withColumnRenamed("resource_id", "new_resource_id")
    return build_response(
        results, "tag_name", "tag_created", "found", "new_resource_id"
    )
