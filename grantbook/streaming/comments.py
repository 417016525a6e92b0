"""Streaming ingestion of new comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.changes.batch import apply_requests
from grantbook.operators.changes.content import add_comment
from grantbook.operators.integrity.rules import REJECTED
from grantbook.sources.catalog import OUTCOMES, Catalog
from grantbook.sources.output import OutputFolder, parts_to_merge
from grantbook.streaming.held_pairs import GrantPairIndex
from grantbook.streaming.runner import FAN_IN, read_stream, run_stream

REJECTED_COMMENTS = "rejected_comments"

_REQUEST_COLUMNS = ["request_id", "request_ts", "resource_id", "actor_id", "body"]


def stream_comment_intake(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Ingest comments whose authors have access, and return all accepted comments.

    ``output`` is a catalog snapshot. Each micro-batch appends comments, audit rows, outcomes and
    ``rejected_comments`` in one commit. Requests that already have an outcome are skipped, so both
    redelivered requests and batches replayed after a restart are idempotent.
    """
    is_comment = f"operation = '{add_comment.operation}'"
    request_stream = read_stream(spark, source or folder, "requests").where(is_comment)
    target = OutputFolder(spark, output)
    catalog_path = target.uri if target.latest else folder
    catalog = Catalog.open(spark, catalog_path, optional=["resource_comments"])
    grant_index = GrantPairIndex(catalog, target.uri)

    def process_batch(requests: DataFrame, _: int) -> None:
        nonlocal catalog
        pruned_catalog = grant_index.catalog_for(
            requests.select("resource_id", "actor_id")
        )
        result = apply_requests(
            catalog, requests, add_comment, judged_by=pruned_catalog
        )
        rejected = result.verdicts[add_comment].where(REJECTED)
        rejected = rejected.select(*_REQUEST_COLUMNS, "error_code", "error_message")
        updated = result.catalog.with_rows(REJECTED_COMMENTS, rejected)
        compacted = updated.with_merged_parts(
            parts_to_merge(target.commits + 1, FAN_IN)
        )
        catalog = compacted.save(target, "stream_comment_intake")

    run_stream(
        request_stream.select("operation", *_REQUEST_COLUMNS),
        target,
        process_batch,
        every,
    )

    accepted = catalog[OUTCOMES].where(f"accepted AND {is_comment}")
    return (
        catalog["resource_comments"]
        .join(
            accepted.selectExpr("request_id", "entity_id AS comment_id"), "comment_id"
        )
        .select(
            "request_id", "resource_id", "employee_id", "comment_text", "created_at"
        )
    )
