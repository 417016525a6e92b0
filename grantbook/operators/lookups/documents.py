"""Ordered lists of documents and versions.

``position`` is the row number within each list. Lists are sorted newest to oldest, with null
timestamps first and ids as tiebreakers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook import errors
from grantbook.functions.times import descending_time_key
from grantbook.operators.lookups.predicates import require_employee, validate_employee
from grantbook.operators.staff import names, get_owned_resources
from grantbook.plans.joins import (
    Ids,
    build_agg_columns,
    lookup,
    filter_by_ids,
    union_all,
    with_counts,
)
from grantbook.plans.ordering import with_row_number
from grantbook.sources.catalog import Catalog


def category_resources(catalog: Catalog, category_id: Ids = None) -> DataFrame:
    """List the documents in the selected categories. A document linked twice appears twice."""
    links = filter_by_ids(
        catalog["resource_terms"].where("kind = 'category'"), "term_id", category_id
    )
    output_cols = ["link_id", "resource_id", "title", "owner_name", "created_at"]
    documents = links.join(get_owned_resources(catalog), "resource_id")
    documents = documents.selectExpr("term_id AS category_id", *output_cols)
    order_by = [descending_time_key("created_at"), "resource_id", "link_id"]
    ranked = with_row_number(documents, "position", ["category_id"], order_by)
    return _sort_if_single_id(
        ranked.select("category_id", "position", *output_cols), category_id
    )


def resource_versions(catalog: Catalog, resource_id: Ids = None) -> DataFrame:
    """List the selected documents' versions with author names, highest version number first."""
    versions = catalog["resource_versions"].withColumnRenamed("created_by", "author_id")
    versions = filter_by_ids(versions, "resource_id", resource_id)
    output_cols = ["version_id", "title", "version_number", "created_at", "created_by"]
    with_authors = versions.join(names(catalog, "author_id", "created_by"), "author_id")
    order_by = ["~version_number", "version_id"]
    ranked = with_row_number(
        with_authors.select("resource_id", *output_cols),
        "position",
        ["resource_id"],
        order_by,
    )
    return _sort_if_single_id(
        ranked.select("resource_id", "position", *output_cols), resource_id
    )


def employee_resources(catalog: Catalog, employee_id: int) -> DataFrame:
    """List the documents owned by an employee."""
    return _list_owned_resources(
        catalog, require_employee(catalog, employee_id)
    ).orderBy("position")


def shared_resources(catalog: Catalog, employee_id: int) -> DataFrame:
    """List the documents shared with an employee, one row per grant."""
    return _list_shared_resources(
        catalog, require_employee(catalog, employee_id)
    ).orderBy("position")


def batch_get_employee_resources(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """:func:`employee_resources` for a table of ``(request_id, employee_id)``."""
    return _run_batch_lookup(catalog, requests, _list_owned_resources)


def batch_get_shared_resources(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """:func:`shared_resources` for a table of ``(request_id, employee_id)``."""
    return _run_batch_lookup(catalog, requests, _list_shared_resources)


def get_latest_versions(catalog: Catalog) -> DataFrame:
    """Return each document's highest-numbered version, breaking ties by highest id.

    The aggregation uses only ids and version numbers; content is fetched for the latest version only.
    """
    versions = catalog["resource_versions"]
    latest_ids = versions.groupBy("resource_id").agg(
        F.expr("max(struct(version_number, version_id)).version_id AS version_id")
    )
    return versions.join(latest_ids.select("version_id"), "version_id", "left_semi")


def build_document_records(catalog: Catalog) -> DataFrame:
    """Build one denormalized record per document: owner, latest content, terms and usage counts."""
    terms = catalog["catalog_terms"].select("term_id", "kind", "name")
    # The collected set is bounded by the vocabulary size, however many links a document has.
    term_names_expr = "sort_array(collect_set(IF(kind = '{}', name, NULL)))".format
    labels = (
        catalog["resource_terms"]
        .join(terms, ["term_id", "kind"])
        .groupBy("resource_id")
        .agg(
            *build_agg_columns(
                categories=term_names_expr("category"), tags=term_names_expr("tag")
            )
        )
    )
    usage_dfs = {
        "grantees": catalog["resource_access"]
        .select("resource_id", "employee_id")
        .distinct(),
        "comments": catalog["resource_comments"],
        "files": catalog["resource_files"],
    }
    documents = with_counts(
        catalog["resources"].join(
            names(catalog, "owner_id", "owner_name"), "owner_id", "left"
        ),
        union_all(
            df.selectExpr("resource_id", f"'{metric}' AS use")
            for metric, df in usage_dfs.items()
        ),
        "resource_id",
        **{metric: f"count_if(use = '{metric}')" for metric in usage_dfs},
    )
    latest = get_latest_versions(catalog).select(
        "resource_id", "version_number", "content"
    )
    return (
        documents.join(labels, "resource_id", "left")
        .join(latest, "resource_id", "left")
        .selectExpr(
            "resource_id",
            "title",
            "owner_name",
            "version_number",
            "content",
            "coalesce(categories, array()) AS categories",
            "coalesce(tags, array()) AS tags",
            *usage_dfs,
        )
    )


def _sort_if_single_id(df: DataFrame, ids: Ids) -> DataFrame:
    return df.orderBy("position") if isinstance(ids, int) else df


def _list_owned_resources(catalog: Catalog, people: DataFrame) -> DataFrame:
    output_cols = ["resource_id", "title", "created_at"]
    documents = catalog["resources"].selectExpr("owner_id AS employee_id", *output_cols)
    owned = lookup(documents, people, "employee_id", "inner")
    order_by = [descending_time_key("created_at"), "resource_id"]
    ranked = with_row_number(owned, "position", ["employee_id"], order_by)
    return ranked.select(*people.columns, "position", *output_cols)


def _list_shared_resources(catalog: Catalog, people: DataFrame) -> DataFrame:
    output_cols = [
        "resource_id",
        "title",
        "owner_name",
        "granted_at",
        "is_manager_granted",
    ]
    grants = (
        lookup(catalog["resource_access"], people, "employee_id", "inner")
        .join(get_owned_resources(catalog), "resource_id")
        .select(*people.columns, "access_id", *output_cols)
    )
    ranked = with_row_number(
        grants,
        "position",
        ["employee_id"],
        [descending_time_key("granted_at"), "access_id"],
    )
    return ranked.select(*people.columns, "position", *output_cols)


def _run_batch_lookup(
    catalog: Catalog,
    requests: DataFrame,
    lookup_fn: Callable[[Catalog, DataFrame], DataFrame],
) -> DataFrame:
    """Look up the first request per employee. Unknown employees get an error row at position 0."""
    deduped = requests.groupBy("employee_id").agg(
        F.expr("min(request_id) AS request_id")
    )
    validated = validate_employee(catalog, deduped)
    id_cols = ["request_id", "employee_id"]
    rejected = validated.where("NOT employee_exists").selectExpr(
        *id_cols, "0L AS position", f"'{errors.EMPLOYEE_NOT_FOUND.code}' AS error_code"
    )
    return union_all(
        [
            rejected,
            lookup_fn(catalog, validated.where("employee_exists").select(id_cols)),
        ]
    )
