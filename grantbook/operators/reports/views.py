"""Temporary view registration for querying a catalogue with ``spark.sql``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from grantbook.operators.lookups.routines import register_routines
from grantbook.operators.reports.access import access_by_employee, access_by_resource
from grantbook.schema import TABLES
from grantbook.sources.catalog import AUDIT_LOG, Catalog

REPORT_VIEWS = {
    "employee_access_view": access_by_employee,
    "resource_access_view": access_by_resource,
}

# Separate views for categories, tags and their mappings: view name -> (table, kind, columns).
_ASSIGNMENT_COLUMNS = ("assigned_at", "assigned_by")
_KIND_VIEWS = {
    "resource_categories": (
        "catalog_terms",
        "category",
        ("term_id AS category_id", "name", "description"),
    ),
    "tags": ("catalog_terms", "tag", ("term_id AS tag_id", "name")),
    "resource_category_mapping": (
        "resource_terms",
        "category",
        (
            "link_id AS mapping_id",
            "resource_id",
            "term_id AS category_id",
            *_ASSIGNMENT_COLUMNS,
        ),
    ),
    "resource_tags": (
        "resource_terms",
        "tag",
        (
            "link_id AS resource_tag_id",
            "resource_id",
            "term_id AS tag_id",
            *_ASSIGNMENT_COLUMNS,
        ),
    ),
}

# Temporary views and functions are shared by all threads in a session.
_registration_lock = Lock()


def register_views(catalog: Catalog) -> None:
    """Create a temporary view for every table, every kind of term and both access reports.

    Also registers the lookups as table functions over those views.
    """
    with _registration_lock:
        _register(catalog)


@contextmanager
def registered(catalog: Catalog) -> Iterator[None]:
    """Like :func:`register_views`, but block other threads from replacing the views until exit."""
    with _registration_lock:
        _register(catalog)
        yield


def _register(catalog: Catalog) -> None:
    for name in TABLES:
        catalog[name].createOrReplaceTempView(name)
    catalog[AUDIT_LOG].createOrReplaceTempView("logs")
    for name, (table, kind, columns) in _KIND_VIEWS.items():
        catalog[table].where(f"kind = '{kind}'").selectExpr(
            *columns
        ).createOrReplaceTempView(name)
    for name, build_report in REPORT_VIEWS.items():
        build_report(catalog).createOrReplaceTempView(name)
    register_routines(catalog.spark)
