"""Entry points that run a procedure over a request journal and write the next snapshot.

Every function reads the catalog in ``folder`` and the journal in ``requests`` (by default also in
``folder``). It commits the changed tables, the outcomes and the audit rows to ``output`` (by
default a new folder under ``spark.checkpoint.dir``). It returns one response row per request,
with ``error_code`` if the request was rejected and the applied changes otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.changes import access, content, organisation, taxonomy
from grantbook.operators.changes.batch import run_batch
from grantbook.operators.changes.procedure import Audit, Procedure
from grantbook.operators.integrity.rows import get_latest_changes
from grantbook.operators.integrity.rules import ACCEPTED, build_response
from grantbook.plans.joins import lookup, union_all, with_counts
from grantbook.schema import TABLES
from grantbook.sources.catalog import Catalog


def add_departments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Add root departments, and child departments whose parent exists."""
    procedures = [organisation.add_department, organisation.add_child_department]
    results = _run_procedures(spark, folder, output, requests, *procedures)
    results = results.withColumnRenamed("department_id", "parent_id")
    return build_response(results, "new_id", "manager_id", "parent_id", "details")


def add_employee(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Add employees to existing departments."""
    results = _run_procedures(
        spark, folder, output, requests, organisation.add_employee
    )
    default = TABLES["employees"].field("allow_access").default
    results = results.selectExpr(
        "*", f"{default} AS allow_access", "request_ts AS created_at"
    )
    return build_response(
        results, "new_id", "department_id", "allow_access", "created_at", "details"
    )


def remove_employee(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Delete employees, except managers and those still referenced by other rows."""
    results = _run_procedures(
        spark, folder, output, requests, organisation.remove_employee
    )
    return results.select("request_id", "employee_id", "error_code")


def update_access_setting(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Set whether employees accept grants, keeping the latest valid value per employee."""
    results = _run_procedures(
        spark, folder, output, requests, organisation.update_access_setting
    )
    results = _with_final_values(
        results, ["employee_id"], allow_access="flag", updated_at="request_ts"
    )
    return build_response(results, "details", "final_allow_access", "final_updated_at")


def grant_resource_access(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Grant access when requested by the owner or grantee's manager, if the grantee allows it."""
    results = _run_procedures(
        spark, folder, output, requests, access.grant_resource_access
    )
    results = results.withColumnRenamed("request_ts", "granted_at")
    return build_response(
        results, "new_id", "is_manager_granted", "granted_at", "details"
    )


def revoke_resource_access(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Revoke grants when requested by the grantor, grantee or grantee's manager."""
    results = _run_procedures(
        spark, folder, output, requests, access.revoke_resource_access
    )
    return build_response(results, "access_id", "resource_id", "employee_id")


def revoke_granted_access(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Revoke grants when requested by the document owner, grantee or grantee's manager."""
    results = _run_procedures(
        spark, folder, output, requests, access.revoke_granted_access
    )
    return build_response(results, "access_id", "resource_id", "employee_id")


def add_access_restriction(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Add restrictions that block grants to an employee from specific grantors."""
    results = _run_procedures(
        spark, folder, output, requests, access.add_access_restriction
    )
    results = results.withColumnsRenamed(
        {"target_id": "restricted_employee_id", "request_ts": "created_at"}
    )
    return build_response(
        results,
        "new_id",
        "employee_id",
        "restricted_employee_id",
        "created_at",
        "details",
    )


def remove_access_restriction(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Remove restrictions when requested by the employees who set them."""
    results = _run_procedures(
        spark, folder, output, requests, access.remove_access_restriction
    )
    return build_response(
        results, "restriction_id", "employee_id", "restricted_employee_id"
    )


def restrict_access(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Enable or disable restrictions on one grantor or on all grantors."""
    results = _run_procedures(
        spark, folder, output, requests, access.restrict_access
    ).selectExpr(
        "*", "target_id IS NULL AS everyone", "coalesce(target_id, 0) AS colleague"
    )
    results = _with_final_values(
        results, ["employee_id", "everyone", "colleague"], on="switches_on"
    )
    results = results.withColumnRenamed("final_on", "finally_restricted")
    return build_response(results, "effect", "finally_restricted")


def add_resource(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Register documents for existing owners."""
    results = _run_procedures(spark, folder, output, requests, content.add_resource)
    results = results.withColumnRenamed("request_ts", "created_at")
    return build_response(results, "new_id", "owner_id", "created_at", "details")


def remove_resource(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Delete documents and their grants at the owner's request, unless other child rows exist."""
    grants = Catalog.open(spark, folder)["resource_access"]
    results = _run_procedures(spark, folder, output, requests, content.remove_resource)
    results = with_counts(results, grants, "resource_id", grants_deleted="count(*)")
    return build_response(results, "resource_id", "grants_deleted")


def create_resource_version(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Append numbered versions and set each document's title from its latest version."""
    results = _run_procedures(
        spark, folder, output, requests, content.create_resource_version
    )
    results = _with_final_values(
        results, ["resource_id"], title="title", updated_at="request_ts"
    )
    return build_response(
        results,
        "new_id",
        "version_number",
        "details",
        "final_title",
        "final_updated_at",
    )


def add_comment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Add comments from authors who own the document or have been granted access to it."""
    results = _run_procedures(spark, folder, output, requests, content.add_comment)
    results = results.withColumnsRenamed(
        {"body": "comment_text", "request_ts": "created_at"}
    )
    return build_response(results, "new_id", "comment_text", "created_at", "details")


def update_comment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Update comments at the author's request, keeping the latest valid edit per comment."""
    results = _run_procedures(spark, folder, output, requests, content.update_comment)
    results = _with_final_values(
        results, ["comment_id"], text="body", updated_at="request_ts"
    )
    return build_response(results, "comment_id", "final_text", "final_updated_at")


def attach_file(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Attach files from uploaders with access. The response includes a SHA-256 content hash."""
    results = _run_procedures(
        spark, folder, output, requests, content.attach_file
    ).selectExpr("*", "name AS file_name", "sha2(file_content, 256) AS content_sha256")
    return build_response(
        results, "new_id", "file_name", "file_size", "content_sha256", "details"
    )


def create_category(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Create categories."""
    results = _run_procedures(spark, folder, output, requests, taxonomy.create_category)
    results = results.withColumnRenamed("body", "description")
    return build_response(results, "new_id", "description", "details")


def update_category(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Overwrite category names and descriptions, keeping the latest valid update per category."""
    results = _run_procedures(spark, folder, output, requests, taxonomy.update_category)
    results = _with_final_values(
        results, ["category_id"], name="name", description="body"
    )
    is_applied = f"{ACCEPTED} AND category_exists"
    return results.selectExpr(
        "request_id",
        "category_exists AS matched",
        "error_code",
        f"IF({is_applied}, final_name, NULL) AS final_name",
        f"IF({is_applied}, final_description, NULL) AS final_description",
    )


def delete_category(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Delete categories that no document uses."""
    results = _run_procedures(spark, folder, output, requests, taxonomy.delete_category)
    return results.select("request_id", "category_id", "error_code", "deleted")


def add_resource_category(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Assign categories to documents, keeping each document-category pair unique."""
    results = _run_procedures(
        spark, folder, output, requests, taxonomy.add_resource_category
    )
    return _build_link_response(results, "category_id")


def add_tag_to_resource(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Assign tags to documents, keeping each document-tag pair unique."""
    results = _run_procedures(
        spark, folder, output, requests, taxonomy.add_tag_to_resource
    )
    return _build_link_response(results, "tag_id")


def remove_resource_category(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Remove category assignments from documents."""
    results = _run_procedures(
        spark, folder, output, requests, taxonomy.remove_resource_category
    )
    return build_response(results, "category_id", "details")


def create_tag(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Create tags, keeping their names unique regardless of case."""
    results = _run_procedures(spark, folder, output, requests, taxonomy.create_tag)
    return build_response(
        results.withColumnRenamed("name", "tag_name"), "new_id", "tag_name", "details"
    )


def _run_procedures(
    spark: SparkSession,
    folder: str,
    output: str | None,
    requests: str | None,
    *chosen: Procedure,
) -> DataFrame:
    """Apply and commit a batch. Return its validation results with any audit ``details``."""
    batch = run_batch(spark, folder, output, requests, chosen)
    result_dfs = []
    for procedure, results in batch.verdicts.items():
        audits = [effect for effect in procedure.effects if isinstance(effect, Audit)]
        details_exprs = [f"{audit.values['details']} AS details" for audit in audits]
        result_dfs.append(results.selectExpr("*", *details_exprs))
    return union_all(result_dfs)


def _with_final_values(
    results: DataFrame, key: Sequence[str], **values: str
) -> DataFrame:
    """Add ``final_<name>`` columns with the values of the latest accepted request per ``key``."""
    final_exprs = (f"{value} AS final_{name}" for name, value in values.items())
    accepted = results.where(ACCEPTED).selectExpr(*key, "request_id", *final_exprs)
    return lookup(results, get_latest_changes(accepted, key).drop("request_id"), key)


def _build_link_response(results: DataFrame, term_column: str) -> DataFrame:
    results = results.withColumnsRenamed(
        {term_column: "term_id", "actor_id": "assigned_by", "request_ts": "assigned_at"}
    )
    return build_response(
        results, "new_id", "term_id", "assigned_by", "assigned_at", "details"
    )
