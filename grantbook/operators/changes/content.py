"""Procedures for documents and their versions, comments and file attachments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook import errors
from grantbook.operators.changes.procedure import (
    Audit,
    Delete,
    Insert,
    Update,
    procedure,
)
from grantbook.operators.changes.timeline import MatchSpec, Timeline
from grantbook.operators.integrity.rules import (
    ACCEPTED,
    Rule,
    classify_first_wins,
    classify_requests,
    build_column_rules,
)
from grantbook.plans.joins import lookup
from grantbook.plans.ordering import with_running_values
from grantbook.schema import get_referencing_keys

# Audit log message templates.
RESOURCE_ADDED_DETAILS = "added new resource: {title}"
RESOURCE_REMOVED_DETAILS = "resource removed"
VERSION_ADDED_DETAILS = "created new version {version_number}"
COMMENT_ADDED_DETAILS = "added comment to resource {resource_id}"
COMMENT_UPDATED_DETAILS = "comment updated"
FILE_ATTACHED_DETAILS = "attached file to resource {resource_id}"

_HAS_BODY = "(body != '') IS TRUE AS has_body"

_HAS_ACCESS = Rule(
    "holds_grant OR (resource_exists AND actor_id = owner_id)", errors.NO_ACCESS
)


def _with_owner(state: Timeline, requests: DataFrame) -> DataFrame:
    return state.find(
        requests, "resources", "resource_id", "resource_exists", owner_id="owner_id"
    )


def _with_access(state: Timeline, requests: DataFrame) -> DataFrame:
    grant_spec = MatchSpec("resource_access", "resource_id", employee_id="actor_id")
    return state.any_row(_with_owner(state, requests), "holds_grant", grant_spec)


@procedure(
    arguments=["title", "owner_id"],
    effects=[
        Insert("resources", "title", "owner_id"),
        Audit("add", "resource", "new_id", RESOURCE_ADDED_DETAILS, by="owner_id"),
    ],
    rivalry=["request_id"],
)
def add_resource(state: Timeline, requests: DataFrame) -> DataFrame:
    """Register a document for an existing owner. It starts without versions or grants."""
    enriched = state.find(requests, "employees", "owner_id", "owner_exists")
    rules = [
        Rule("owner_exists", errors.OWNER_NOT_FOUND),
        *build_column_rules("resources", "title"),
    ]
    return classify_requests(enriched, rules)


@procedure(
    arguments=["resource_id", "actor_id"],
    effects=[
        Delete("resources", "resource_id"),
        Delete("resource_access", "resource_id"),
        Audit(
            "delete", "resource", "resource_id", RESOURCE_REMOVED_DETAILS, by="actor_id"
        ),
    ],
    subject="resource_id",
    rivalry=["resource_id"],
)
def remove_resource(state: Timeline, requests: DataFrame) -> DataFrame:
    """Delete a document and its grants at the owner's request, unless other rows reference it."""
    child_specs = [
        MatchSpec(key.child, key.column)
        for key in get_referencing_keys("resources")
        if key.child != "resource_access"
    ]
    enriched = state.any_row(_with_owner(state, requests), "has_content", *child_specs)
    rules = [
        Rule("resource_exists AND NOT taken", errors.RESOURCE_NOT_FOUND),
        Rule("actor_id = owner_id", errors.NOT_OWNER),
        Rule("NOT has_content", errors.FK_CHILD_EXISTS),
    ]
    return classify_first_wins(enriched, ["resource_id"], rules)


@procedure(
    arguments=["resource_id", "title", "actor_id"],
    payload=["body"],
    effects=[
        Insert(
            "resource_versions",
            "resource_id",
            "title",
            "version_number",
            content="body",
            created_by="actor_id",
        ),
        Update("resources", "resource_id", "title"),
        Audit(
            "version", "resource", "resource_id", VERSION_ADDED_DETAILS, by="actor_id"
        ),
    ],
    rivalry=["resource_id"],
)
def create_resource_version(state: Timeline, requests: DataFrame) -> DataFrame:
    """Append the next numbered version and update the document title. Any employee may do so."""
    enriched = state.find(requests, "resources", "resource_id", "resource_exists")
    enriched = state.find(enriched, "employees", "actor_id", "actor_exists")
    rules = [
        Rule("resource_exists", errors.RESOURCE_NOT_FOUND),
        *build_column_rules("resource_versions", "title", created_by="actor_id"),
        Rule("actor_exists", errors.FK_PARENT_MISSING),
    ]
    validated = with_running_values(
        classify_requests(enriched, rules),
        ["resource_id"],
        ["request_id"],
        totals={"added_so_far": f"IF({ACCEPTED}, 1, 0)"},
        at_most=state.batch_size,
    )
    versions = state.stored(
        MatchSpec("resource_versions", "resource_id"), "version_number"
    )
    max_versions = versions.groupBy("resource_id").agg(
        F.expr("max(version_number) AS highest_stored")
    )
    return lookup(validated, max_versions, "resource_id").selectExpr(
        "*", "coalesce(highest_stored, 0) + added_so_far AS version_number"
    )


@procedure(
    arguments=["resource_id", "actor_id", _HAS_BODY],
    payload=["body"],
    effects=[
        Insert(
            "resource_comments",
            "resource_id",
            employee_id="actor_id",
            comment_text="body",
        ),
        Audit("add", "comment", "new_id", COMMENT_ADDED_DETAILS, by="actor_id"),
    ],
    rivalry=["request_id"],
)
def add_comment(state: Timeline, requests: DataFrame) -> DataFrame:
    """Add a comment to a document that the actor owns or has been granted access to."""
    rules = [_HAS_ACCESS, Rule("has_body", errors.NOT_NULL)]
    return classify_requests(_with_access(state, requests), rules)


@procedure(
    arguments=["comment_id", "actor_id", _HAS_BODY],
    payload=["body"],
    effects=[
        Update("resource_comments", "comment_id", comment_text="body"),
        Audit(
            "update", "comment", "comment_id", COMMENT_UPDATED_DETAILS, by="actor_id"
        ),
    ],
    subject="comment_id",
    rivalry=["request_id"],
)
def update_comment(state: Timeline, requests: DataFrame) -> DataFrame:
    """Replace the text of the actor's own comment, even if they lost access to the document."""
    enriched = state.find(
        requests,
        "resource_comments",
        "comment_id",
        "comment_exists",
        author_id="employee_id",
    )
    rules = [
        Rule("comment_exists", errors.NO_DATA_FOUND),
        Rule("actor_id = author_id", errors.NOT_AUTHOR),
        Rule("has_body", errors.NOT_NULL),
    ]
    return classify_requests(enriched, rules)


@procedure(
    arguments=["resource_id", "name", "file_size", "file_type", "actor_id"],
    payload=["file_content"],
    effects=[
        Insert(
            "resource_files",
            "resource_id",
            "file_size",
            "file_type",
            "file_content",
            file_name="name",
            uploaded_by="actor_id",
        ),
        Audit("attach", "file", "new_id", FILE_ATTACHED_DETAILS, by="actor_id"),
    ],
    rivalry=["request_id"],
)
def attach_file(state: Timeline, requests: DataFrame) -> DataFrame:
    """Attach a file if the actor is the owner or a grantee. The declared size is not verified."""
    rules = [
        _HAS_ACCESS,
        *build_column_rules(
            "resource_files", "file_size", "file_type", file_name="name"
        ),
    ]
    return classify_requests(_with_access(state, requests), rules)
