"""Procedures for categories and tags. Assigning either does not require access to the document."""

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
    mark_key_taken,
)
from grantbook.plans.joins import build_agg_columns, lookup

# Audit log message templates.
CATEGORY_CREATED_DETAILS = "created new category: {name}"
CATEGORY_UPDATED_DETAILS = "category updated"
CATEGORY_DELETED_DETAILS = "category deleted"
CATEGORY_ASSIGNED_DETAILS = "added category to resource {resource_id}"
CATEGORY_UNASSIGNED_DETAILS = "removed category from resource {resource_id}"
TAG_CREATED_DETAILS = "created new tag: {name}"
TAG_ASSIGNED_DETAILS = "added tag to resource {resource_id}"


def with_category(state: Timeline, requests: DataFrame) -> DataFrame:
    """Add ``category_exists`` for the requests' ``category_id``."""
    return state.find(
        requests, "catalog_terms", "category_id", "category_exists", kind="category"
    )


def with_stored_tag(state: Timeline, requests: DataFrame) -> DataFrame:
    """Look up ``name`` in the stored tags, ignoring case.

    Adds ``folded_name``, plus the ``stored_tag_id`` and ``stored_tag_name`` of the oldest match.
    """
    tags = state.catalog["catalog_terms"].where("kind = 'tag'")
    oldest_tags = tags.groupBy(F.expr("lower(name) AS folded_name")).agg(
        *build_agg_columns(
            stored_tag_id="min(term_id)", stored_tag_name="min_by(name, term_id)"
        )
    )
    normalized = _with_kind(requests, "tag").selectExpr(
        "*", "lower(name) AS folded_name"
    )
    return lookup(normalized, oldest_tags, "folded_name")


def _with_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.selectExpr("*", f"'{kind}' AS kind")


@procedure(
    arguments=["name", "body"],
    effects=[
        Insert("catalog_terms", "kind", "name", description="body"),
        Audit("create", "category", "new_id", CATEGORY_CREATED_DETAILS),
    ],
    rivalry=["request_id"],
)
def create_category(state: Timeline, requests: DataFrame) -> DataFrame:
    """Create a category with ``body`` as its description. Duplicate names are allowed."""
    rules = build_column_rules("catalog_terms", "name", description="body")
    return classify_requests(_with_kind(requests, "category"), rules)


@procedure(
    arguments=["category_id", "name", "body"],
    effects=[
        Update(
            "catalog_terms",
            "name",
            term_id="category_id",
            description="body",
            when="category_exists",
        ),
        Audit("update", "category", "category_id", CATEGORY_UPDATED_DETAILS),
    ],
    subject="category_id",
    rivalry=["request_id"],
)
def update_category(state: Timeline, requests: DataFrame) -> DataFrame:
    """Overwrite a category's name and description. An unknown id is accepted and only logged."""
    rules = [
        Rule(f"NOT category_exists OR ({rule.must_hold})", rule.refusal)
        for rule in build_column_rules("catalog_terms", "name", description="body")
    ]
    return classify_requests(
        with_category(state, _with_kind(requests, "category")), rules
    )


@procedure(
    arguments=["category_id"],
    effects=[
        Delete("catalog_terms", term_id="category_id", when="deleted"),
        Audit("delete", "category", "category_id", CATEGORY_DELETED_DETAILS),
    ],
    subject="category_id",
    rivalry=["category_id"],
)
def delete_category(state: Timeline, requests: DataFrame) -> DataFrame:
    """Delete a category that no document uses. An unknown id is accepted and only logged."""
    enriched = with_category(state, _with_kind(requests, "category"))
    links = MatchSpec("resource_terms", "kind", term_id="category_id")
    enriched = state.any_row(enriched, "in_use", links)
    verdicts = classify_requests(enriched, [Rule("NOT in_use", errors.CATEGORY_IN_USE)])
    delete_expr = f"{ACCEPTED} AND category_exists AND NOT taken"
    return mark_key_taken(verdicts, ["category_id"], delete_expr).selectExpr(
        "*", f"{delete_expr} AS deleted"
    )


def _validate_link(
    state: Timeline,
    requests: DataFrame,
    kind: str,
    not_found_error: errors.ErrorCode,
    duplicate_error: errors.ErrorCode,
) -> DataFrame:
    term_column = f"{kind}_id"
    enriched = _with_kind(requests, kind)
    enriched = state.find(
        enriched, "catalog_terms", term_column, "term_exists", kind=kind
    )
    links = MatchSpec("resource_terms", "resource_id", "kind", term_id=term_column)
    enriched = state.any_row(enriched, "linked", links)
    enriched = state.find(enriched, "resources", "resource_id", "resource_exists")
    enriched = state.find(enriched, "employees", "actor_id", "actor_exists")
    rules = [
        Rule("term_exists", not_found_error),
        Rule("NOT (linked OR taken)", duplicate_error),
        *build_column_rules("resource_terms", "resource_id", assigned_by="actor_id"),
        Rule("resource_exists AND actor_exists", errors.FK_PARENT_MISSING),
    ]
    return classify_first_wins(enriched, ["resource_id", term_column], rules)


@procedure(
    arguments=["resource_id", "category_id", "actor_id"],
    effects=[
        Insert(
            "resource_terms",
            "resource_id",
            "kind",
            term_id="category_id",
            assigned_by="actor_id",
        ),
        Audit(
            "add", "category", "category_id", CATEGORY_ASSIGNED_DETAILS, by="actor_id"
        ),
    ],
    rivalry=["resource_id", "category_id"],
)
def add_resource_category(state: Timeline, requests: DataFrame) -> DataFrame:
    """Assign a category to a document, rejecting duplicate assignments."""
    return _validate_link(
        state,
        requests,
        "category",
        errors.CATEGORY_NOT_FOUND,
        errors.ALREADY_CATEGORIZED,
    )


@procedure(
    arguments=["resource_id", "tag_id", "actor_id"],
    effects=[
        Insert(
            "resource_terms",
            "resource_id",
            "kind",
            term_id="tag_id",
            assigned_by="actor_id",
        ),
        Audit("add", "tag", "tag_id", TAG_ASSIGNED_DETAILS, by="actor_id"),
    ],
    rivalry=["resource_id", "tag_id"],
)
def add_tag_to_resource(state: Timeline, requests: DataFrame) -> DataFrame:
    """Assign a tag to a document, rejecting duplicate assignments."""
    return _validate_link(
        state, requests, "tag", errors.TAG_NOT_FOUND, errors.ALREADY_TAGGED
    )


@procedure(
    arguments=["link_id", "actor_id"],
    effects=[
        Delete("resource_terms", "link_id"),
        Audit(
            "remove",
            "category",
            "category_id",
            CATEGORY_UNASSIGNED_DETAILS,
            by="actor_id",
        ),
    ],
    subject="link_id",
    rivalry=["link_id"],
)
def remove_resource_category(state: Timeline, requests: DataFrame) -> DataFrame:
    """Remove a category from a document. The actor is optional, but must exist to be logged."""
    enriched = state.find(
        requests,
        "resource_terms",
        "link_id",
        "link_exists",
        kind="category",
        resource_id="resource_id",
        category_id="term_id",
    )
    enriched = state.find(enriched, "employees", "actor_id", "actor_exists")
    rules = [
        Rule("link_exists AND NOT taken", errors.NO_DATA_FOUND),
        Rule("actor_id IS NULL OR actor_exists", errors.FK_PARENT_MISSING),
    ]
    return classify_first_wins(enriched, ["link_id"], rules)


@procedure(
    arguments=["name"],
    effects=[
        Insert("catalog_terms", "kind", "name"),
        Audit("create", "tag", "new_id", TAG_CREATED_DETAILS),
    ],
    rivalry=["lower(name)"],
)
def create_tag(state: Timeline, requests: DataFrame) -> DataFrame:
    """Create a tag, preserving its case and rejecting case-insensitive duplicates."""
    rules = [
        Rule("stored_tag_id IS NULL AND NOT taken", errors.TAG_EXISTS),
        *build_column_rules("catalog_terms", "name"),
    ]
    return classify_first_wins(with_stored_tag(state, requests), ["folded_name"], rules)
