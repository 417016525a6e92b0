"""Catalogue search over text, category, tag, owner and creation time, in any combination.

Search text is matched case-insensitively against the current title and the content of any version.
``%`` matches any sequence of characters and ``_`` any single character. Time bounds are inclusive.

To avoid a cross join with the catalogue, each search gets an *anchor*: a join key derived from its
most selective filter, made up of a kind (such as owner or tag) and an id. An equi-join on the
anchor, with the time range and term filters in its condition, yields the candidates. Text matching
runs last. A search with no id filter is anchored on its text and uses an inverted n-gram index.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.text import longest_literal, matches_pattern, wildcard_regex
from grantbook.functions.times import descending_time_key, timestamp
from grantbook.operators.lookups.ngrams import find_pattern_matches
from grantbook.operators.staff import names, get_owned_resources
from grantbook.plans.concurrency import run_in_parallel
from grantbook.plans.joins import build_agg_columns, lookup, union_all
from grantbook.plans.lineage import counted, materialize, materialize_with_metrics
from grantbook.plans.ordering import with_row_number, top_n_per_group
from grantbook.sources.catalog import Catalog

FILTERS = (
    "search_text",
    "category_id",
    "tag_id",
    "owner_id",
    "created_from",
    "created_to",
)

# Anchor kinds, from most to least selective.
_OWNER, _TAG, _CATEGORY, _TEXT, _MONTH = range(5)
_ANCHOR_KEY = ["anchor_kind", "anchor_id"]
_ANCHOR_KIND = f"""CASE
    WHEN owner_id IS NOT NULL THEN {_OWNER} WHEN tag_id IS NOT NULL THEN {_TAG}
    WHEN category_id IS NOT NULL THEN {_CATEGORY} WHEN literal != '' THEN {_TEXT}
    ELSE {_MONTH} END"""

_PATTERN_PARTS = (
    f"{longest_literal('pattern')} AS literal",
    f"{wildcard_regex('pattern')} AS regex",
)
_TEXT_MATCHES = matches_pattern("text", "literal", "regex")
_PERIOD_MATCHES = """(created_from IS NULL OR created_at >= created_from)
    AND (created_to IS NULL OR created_at <= created_to)"""
_PERIOD_AND_TERMS_MATCH = f"""{_PERIOD_MATCHES}
    AND (category_id IS NULL OR array_contains(categories, category_id))
    AND (tag_id IS NULL OR array_contains(tags, tag_id))"""
_NEWEST_FIRST = [descending_time_key("created_at"), "resource_id"]
_OUTPUT_COLUMNS = ["resource_id", "title", "owner_name", "created_at"]


def search(
    catalog: Catalog,
    search_text: str | None = None,
    *,
    category_id: int | None = None,
    tag_id: int | None = None,
    owner_id: int | None = None,
    created_from: datetime | None = None,
    created_to: datetime | None = None,
) -> DataFrame:
    """Run a single search and return the matching documents, newest first.

    Filters are pushed down to the scans, and the searched text is not shuffled.
    """
    resources = catalog["resources"]
    if owner_id is not None:
        resources = resources.where(F.col("owner_id") == owner_id)
    if created_from is not None:
        resources = resources.where(f"created_at >= {timestamp(created_from)}")
    if created_to is not None:
        resources = resources.where(f"created_at <= {timestamp(created_to)}")
    for kind, term_id in (("category", category_id), ("tag", tag_id)):
        if term_id is not None:
            links = catalog["resource_terms"].where(f"kind = '{kind}'")
            links = (
                links.where(F.col("term_id") == term_id)
                .select("resource_id")
                .distinct()
            )
            resources = resources.join(links, "resource_id", "left_semi")
    if search_text:
        pattern = catalog.spark.sql(
            "VALUES (lower(?)) AS search(pattern)", [search_text]
        )
        literal, regex = pattern.selectExpr(*_PATTERN_PARTS).first()
        texts = _get_searchable_texts(catalog).withColumns(
            {"literal": F.lit(literal), "regex": F.lit(regex)}
        )
        matching_ids = texts.where(_TEXT_MATCHES).select("resource_id").distinct()
        resources = resources.join(matching_ids, "resource_id", "left_semi")
    return (
        resources.join(names(catalog, "owner_id", "owner_name"), "owner_id")
        .select(_OUTPUT_COLUMNS)
        .orderBy(F.desc_nulls_first("created_at"), "resource_id")
    )


def run_searches(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return all hits for each request, ranked newest first. Access is not checked.

    ``requests`` has a unique ``request_id`` and the ``FILTERS`` columns, null for unset filters.
    """
    request_mapping, searches, anchor_counts = _deduplicate_searches(requests)
    tasks = [
        lambda: _filter_candidates(
            catalog, _candidates(catalog, searches, anchor_counts)
        )
    ]
    if anchor_counts["texts"]:
        tasks.append(
            partial(_find_text_hits, catalog, searches.where(f"anchor_kind = {_TEXT}"))
        )
    results, row_bounds = zip(*run_in_parallel(tasks))
    hits = union_all(df.select("search_id", *_OUTPUT_COLUMNS) for df in results)
    ranked = with_row_number(
        hits, "position", ["search_id"], _NEWEST_FIRST, at_most=sum(row_bounds)
    )
    return ranked.join(request_mapping, "search_id").select(
        "request_id", "position", *_OUTPUT_COLUMNS
    )


def run_visible_searches(
    catalog: Catalog, requests: DataFrame, page_size: int = 10
) -> DataFrame:
    """Return the newest hits visible to each request's ``actor_id``, with their total count.

    A document is visible if the caller owns it or has a grant on it. Candidates are the specified
    owner's documents if the search has an owner filter, and otherwise those visible to the caller.
    """
    request_mapping, searches, _ = _deduplicate_searches(
        requests.where("actor_id IS NOT NULL"), "actor_id"
    )
    documents = _with_terms(catalog, catalog["resources"], searches)
    owned = catalog["resources"].selectExpr("resource_id", "owner_id AS actor_id")
    granted = catalog["resource_access"].selectExpr(
        "resource_id", "employee_id AS actor_id"
    )
    callers = searches.select("actor_id").distinct()
    visible = lookup(
        owned.unionByName(granted), callers, "actor_id", "left_semi"
    ).distinct()

    by_owner = searches.join(documents, "owner_id")
    by_owner = lookup(by_owner, visible, ["resource_id", "actor_id"], "left_semi")
    by_caller = lookup(searches.where("owner_id IS NULL"), visible, "actor_id", "inner")
    by_caller = lookup(by_caller, documents.drop("owner_id"), "resource_id", "inner")
    hits, _ = _filter_candidates(catalog, by_owner.unionByName(by_caller))
    hits = materialize(hits.select("search_id", "resource_id", "title", "created_at"))

    totals = hits.groupBy("search_id").agg(F.expr("count(*) AS total_hits"))
    pages = top_n_per_group(hits, ["search_id"], _NEWEST_FIRST, page_size).join(
        totals, "search_id"
    )
    return lookup(request_mapping, pages, "search_id", "inner").select(
        "request_id", "position", "resource_id", "title", "total_hits"
    )


def _deduplicate_searches(
    requests: DataFrame, *extra_keys: str
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Deduplicate requests by their search criteria and ``extra_keys``.

    Returns the ``(request_id, search_id)`` mapping, the distinct searches with parsed patterns, and
    the counts of searches anchored on text (``texts``) and on month (``months``).
    """
    criteria = ["nullif(lower(search_text), '') AS pattern", *FILTERS[1:], *extra_keys]
    keyed = requests.selectExpr(
        "request_id", f"struct({', '.join(criteria)}) AS criteria"
    )
    search_ids = keyed.groupBy("criteria").agg(F.expr("min(request_id) AS search_id"))
    prepared, anchor_counts = materialize_with_metrics(
        lookup(keyed, search_ids, "criteria", "inner")
        .select("request_id", "search_id", "criteria.*")
        .selectExpr("*", *_PATTERN_PARTS)
        .selectExpr("*", f"{_ANCHOR_KIND} AS anchor_kind"),
        texts=f"count_if(request_id = search_id AND anchor_kind = {_TEXT})",
        months=f"count_if(request_id = search_id AND anchor_kind = {_MONTH})",
    )
    searches = prepared.where("request_id = search_id").drop("request_id")
    return prepared.select("request_id", "search_id"), searches, anchor_counts


def _year_month_expr(column: str) -> str:
    return f"(year({column}) * 100 + month({column}))"


def _candidates(
    catalog: Catalog, searches: DataFrame, anchor_counts: dict[str, int]
) -> DataFrame:
    """Join searches to documents on the anchor key and apply the time range and term filters."""
    searches = searches.where(f"anchor_kind != {_TEXT}")
    search_anchors = "array(coalesce(owner_id, tag_id, category_id))"
    month = f"coalesce({_year_month_expr('created_at')}, 0L)"
    documents = _with_terms(catalog, get_owned_resources(catalog), searches)
    ids_by_kind = {_OWNER: "array(owner_id)", _TAG: "tags", _CATEGORY: "categories"}
    if anchor_counts["months"]:
        # A search with only a time range is anchored on every month in that range.
        months = catalog["resources"].agg(F.expr(f"collect_set({month})")).scalar()
        out_of_range = f"m < {_year_month_expr('created_from')} OR m > {_year_month_expr('created_to')}"
        months_in_range = f"filter(months, m -> ({out_of_range}) IS NOT TRUE)"
        search_anchors = (
            f"IF(anchor_kind = {_MONTH}, {months_in_range}, {search_anchors})"
        )
        searches, ids_by_kind[_MONTH] = (
            searches.withColumn("months", months),
            f"array({month})",
        )

    anchor_structs = ", ".join(
        f"struct({kind} AS anchor_kind, {ids} AS ids)"
        for kind, ids in ids_by_kind.items()
    )
    keyed_documents = documents.selectExpr("*", f"inline(array({anchor_structs}))")
    keyed_documents = keyed_documents.selectExpr("*", "explode(ids) AS anchor_id")
    return (
        searches.selectExpr("*", f"explode({search_anchors}) AS anchor_id")
        .join(keyed_documents.drop("ids", "owner_id"), _ANCHOR_KEY)
        .where(_PERIOD_AND_TERMS_MATCH)
        .drop("months")
    )


def _find_text_hits(catalog: Catalog, searches: DataFrame) -> tuple[DataFrame, int]:
    """Return the hits and hit count for ``searches`` with only text and an optional time range."""
    matches = find_pattern_matches(
        _get_searchable_texts(catalog), searches.select("search_id", "literal", "regex")
    )
    return counted(
        matches.select("search_id", "resource_id")
        .distinct()
        .join(searches.select("search_id", "created_from", "created_to"), "search_id")
        .join(get_owned_resources(catalog), "resource_id")
        .where(_PERIOD_MATCHES)
        .select("search_id", *_OUTPUT_COLUMNS)
    )


def _with_terms(
    catalog: Catalog, documents: DataFrame, searches: DataFrame
) -> DataFrame:
    """Add each document's ``categories`` and ``tags``, limited to those used in ``searches``."""
    unpivot_expr = "stack(2, 'category', category_id, 'tag', tag_id) AS (kind, term_id)"
    requested_terms = searches.selectExpr(unpivot_expr).distinct()
    collect_terms = "collect_set(IF(kind = '{}', term_id, NULL))".format
    terms = (
        lookup(
            catalog["resource_terms"], requested_terms, ["kind", "term_id"], "left_semi"
        )
        .groupBy("resource_id")
        .agg(
            *build_agg_columns(
                categories=collect_terms("category"), tags=collect_terms("tag")
            )
        )
    )
    return documents.join(terms, "resource_id", "left")


def _filter_candidates(
    catalog: Catalog, candidates: DataFrame
) -> tuple[DataFrame, int]:
    """Return the search-document pairs that pass all filters, and an upper bound on their count."""
    title_matches = matches_pattern("lower(title)", "literal", "regex")
    candidates, counts = materialize_with_metrics(
        candidates.where(_PERIOD_AND_TERMS_MATCH)
        .selectExpr("*", f"(pattern IS NULL OR {title_matches}) IS TRUE AS settled")
        .drop(*FILTERS, *_ANCHOR_KEY, "updated_at", "categories", "tags"),
        total="count(*)",
    )

    # Match content once per version and pattern, however many searches share the pattern. Fan the
    # patterns out over version ids first, so that the content itself is joined on a unique key.
    unmatched = candidates.where("NOT settled")
    versions = catalog["resource_versions"]
    patterns = unmatched.select("resource_id", "pattern", "literal", "regex").distinct()
    version_keys = versions.select("resource_id", "version_id")
    matches = (
        materialize(lookup(version_keys, patterns, "resource_id", "inner"))
        .join(_get_version_texts(versions, "version_id"), "version_id")
        .where(_TEXT_MATCHES)
        .select("resource_id", "pattern")
        .distinct()
    )
    content_hits = lookup(unmatched, matches, matches.columns, "left_semi")
    return candidates.where("settled").unionByName(content_hits), counts["total"]


def _get_version_texts(versions: DataFrame, *keys: str) -> DataFrame:
    return versions.where("content IS NOT NULL").selectExpr(
        *keys, "lower(content) AS text"
    )


def _get_searchable_texts(catalog: Catalog) -> DataFrame:
    """Return lowercased titles and contents, keyed by ``(resource_id, is_title, version_id)``."""
    titles = catalog["resources"].selectExpr(
        "resource_id", "true AS is_title", "0L AS version_id", "lower(title) AS text"
    )
    keys = ("resource_id", "false AS is_title", "version_id")
    return titles.unionByName(_get_version_texts(catalog["resource_versions"], *keys))
