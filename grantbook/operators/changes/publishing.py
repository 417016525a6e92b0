"""Publish a document in a single request: resource, first version, category and tag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook import errors
from grantbook.operators.changes.content import (
    RESOURCE_ADDED_DETAILS,
    VERSION_ADDED_DETAILS,
)
from grantbook.operators.changes.procedure import Audit, Insert, procedure
from grantbook.operators.changes.taxonomy import (
    TAG_CREATED_DETAILS,
    CATEGORY_ASSIGNED_DETAILS,
    TAG_ASSIGNED_DETAILS,
    with_category,
    with_stored_tag,
)
from grantbook.operators.changes.timeline import Timeline
from grantbook.operators.integrity.rules import (
    ACCEPTED,
    Rule,
    classify_requests,
    build_column_rules,
)
from grantbook.plans.joins import build_agg_columns, lookup
from grantbook.plans.lineage import materialize


def _link(kind: str) -> Insert:
    return Insert(
        "resource_terms",
        "resource_id",
        kind=f"'{kind}'",
        term_id=f"{kind}_id",
        assigned_by="owner_id",
        new_id=f"{kind}_link_id",
    )


@procedure(
    arguments=["title", "owner_id", "category_id", "name"],
    payload=["body"],
    effects=[
        Insert("resources", "title", "owner_id", new_id="resource_id"),
        Insert(
            "resource_versions",
            "resource_id",
            "title",
            "version_number",
            content="body",
            created_by="owner_id",
            new_id="version_id",
        ),
        Insert(
            "catalog_terms", "kind", "name", new_id="new_tag_id", when="tag_created"
        ),
        _link("category"),
        _link("tag"),
        Audit("add", "resource", "resource_id", RESOURCE_ADDED_DETAILS, by="owner_id"),
        Audit(
            "version", "resource", "resource_id", VERSION_ADDED_DETAILS, by="owner_id"
        ),
        Audit("create", "tag", "tag_id", TAG_CREATED_DETAILS, when="tag_created"),
        Audit(
            "add", "category", "category_id", CATEGORY_ASSIGNED_DETAILS, by="owner_id"
        ),
        Audit("add", "tag", "tag_id", TAG_ASSIGNED_DETAILS, by="owner_id"),
    ],
    subject="resource_id",
    runs_alone=True,
)
def publish_document(state: Timeline, requests: DataFrame) -> DataFrame:
    """Atomically add a document with its first version, a category and the tag ``name``.

    An existing tag is reused if its name matches case-insensitively. Otherwise the first accepted
    request creates the tag and later requests reuse it.
    """
    enriched = state.find(requests, "employees", "owner_id", "owner_exists")
    enriched = with_stored_tag(state, with_category(state, enriched))
    rules = [
        Rule("owner_exists", errors.OWNER_NOT_FOUND),
        *build_column_rules("resources", "title"),
        *build_column_rules("catalog_terms", "name"),
        Rule("category_exists", errors.CATEGORY_NOT_FOUND),
    ]
    validated = materialize(classify_requests(enriched, rules))
    new_tags = (
        validated.where(f"{ACCEPTED} AND stored_tag_id IS NULL")
        .groupBy("folded_name")
        .agg(
            *build_agg_columns(
                first_id="min(new_tag_id)", first_name="min_by(name, new_tag_id)"
            )
        )
    )
    return lookup(validated, new_tags, "folded_name").selectExpr(
        "*",
        "1L AS version_number",
        "coalesce(stored_tag_id, first_id) AS tag_id",
        "coalesce(stored_tag_name, first_name) AS tag_name",
        "new_tag_id <=> first_id AS tag_created",
    )
