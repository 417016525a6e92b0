"""Jobs that replay a request journal of interleaved operations."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.changes import access, content, organisation, taxonomy
from grantbook.operators.changes.batch import apply_requests, run_batch
from grantbook.plans.joins import union_all
from grantbook.plans.lineage import scratch_scope
from grantbook.sources.catalog import OUTCOMES, Catalog
from grantbook.sources.output import OutputFolder
from grantbook.sources.requests import (
    select_requests,
    read_chained_requests,
    read_requests,
    filter_unprocessed,
)

# All change procedures, grouped so that most run after the procedures they depend on.
# Removals depend on everything but run first, as stored rows almost always determine their outcome.
ALL_PROCEDURES = (
    (content.remove_resource, organisation.add_department, taxonomy.create_category),
    (
        organisation.remove_employee,
        organisation.add_child_department,
        taxonomy.create_tag,
    ),
    (organisation.add_employee,),
    (
        content.add_resource,
        organisation.update_access_setting,
        access.restrict_access,
        access.revoke_resource_access,
        taxonomy.remove_resource_category,
    ),
    (
        access.add_access_restriction,
        access.revoke_granted_access,
        content.create_resource_version,
        taxonomy.add_resource_category,
    ),
    (access.remove_access_restriction,),
    (access.grant_resource_access, taxonomy.add_tag_to_resource),
    (content.add_comment, content.attach_file, taxonomy.delete_category),
    (content.update_comment, taxonomy.update_category),
)


def process_request_journal(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
    batch_size: int = 500_000_000,
    chained: str | None = None,
) -> DataFrame:
    """Apply change requests of every type in ``request_id`` order and return their outcomes.

    Each request sees the effects of all earlier requests and may reference rows they inserted.
    ``chained`` is a folder containing ``chained_requests.parquet``: additional requests in the same
    id sequence that reference such a row by the request that inserted it.

    The journal is processed in batches of about ``batch_size`` records. Batch boundaries do not
    affect outcomes, rows or ids. Each batch commits its tables, audit rows and outcomes atomically.
    If ``output`` already contains a snapshot, the job resumes from it and processes only requests
    without an outcome. This covers both interrupted runs and newly arrived requests.
    """
    target = OutputFolder(spark, output)
    catalog = Catalog.open(spark, target.uri if target.latest else folder)
    journal = read_requests(spark, requests or folder)
    if chained:
        journal = union_all([journal, read_chained_requests(spark, chained)])
    for last_id in _batch_end_ids(filter_unprocessed(catalog, journal), batch_size):
        with scratch_scope():
            batch_df = journal.where(f"request_id <= {last_id}")
            result = apply_requests(catalog, batch_df, *ALL_PROCEDURES, chained=True)
            catalog = result.catalog.save(target, "process_request_journal")
    if not target.latest:
        catalog = catalog.save(target, "process_request_journal")
    return catalog[OUTCOMES]


def _batch_end_ids(journal: DataFrame, batch_size: int) -> list[int]:
    """Return the maximum ``request_id`` of each batch."""
    operations = [
        procedure.operation for group in ALL_PROCEDURES for procedure in group
    ]
    pending_df = select_requests(journal, operations)
    num_pending, max_id = pending_df.selectExpr("count(*)", "max(request_id)").first()
    num_batches = ceil(num_pending / batch_size)
    if num_batches <= 1:
        return [max_id] * num_batches
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return sorted(
        {
            *map(
                int,
                pending_df.approxQuantile("request_id", quantiles, 0.1 / num_batches),
            ),
            max_id,
        }
    )


def apply_access_changes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Replay interleaved restrictions, revocations and grants, and return the resulting grants.

    ``origin`` and ``origin_id`` identify the stored grant or request that each row came from.
    """
    grant = access.grant_resource_access
    revocations = (access.restrict_access, access.revoke_resource_access)
    batch = run_batch(spark, folder, output, requests, revocations, grant)
    grant_requests = batch.verdicts[grant].selectExpr(
        "new_id AS access_id", "request_id"
    )
    return (
        batch.catalog["resource_access"]
        .join(grant_requests, "access_id", "left")
        .selectExpr(
            "IF(request_id IS NULL, 'stored', 'request') AS origin",
            "coalesce(request_id, access_id) AS origin_id",
            "* EXCEPT (access_id, request_id)",
        )
    )
