"""Tests against hand-calculated results for a company of eight employees."""

from datetime import datetime

import pytest

from grantbook import Catalog, RequestRefused, read_requests
from grantbook.operators.changes import content, organisation, queries, taxonomy
from grantbook.operators.changes.batch import apply_requests
from grantbook.operators.lookups import directory, documents
from grantbook.operators.lookups.search import search
from grantbook.operators.reports import access
from grantbook.operators.reports.views import register_views
from tests.support.tables import make_request, tuples, write_tables

COMPANY_TABLES = {
    "departments": [
        (1, "HQ", 1, None),
        (2, "IT", 2, 1),
        (3, "Ops", 2, 1),
        (4, "IT", None, 1),
    ],
    "employees": [
        (1, "Ann", "Adams", 1, 1),
        (2, "Bob", "Brown", 2, 1),
        (3, "Cat", "Cole", 2, 1),
        (4, "Cat", "Cole", 2, 1),
        (5, "Dan", "Diaz", 3, 1),
        (6, "Eve", "Evans", 4, 0),
        (7, "Fay", "Fox", None, 1),
        (8, "Gus", "Abel", 2, 0),
    ],
    "resources": [
        (10, "User guide", 3, datetime(2024, 1, 1)),
        (11, "Runbook", 3, datetime(2024, 1, 2, 12)),
        (12, "Budget", 1, datetime(2024, 1, 3)),
        (13, "Notes", 7, datetime(2024, 1, 4)),
        (14, "Policy", 5, datetime(2024, 1, 5)),
    ],
    "resource_access": [
        (1, 10, 4, 3, None, 0),
        (2, 11, 4, 3, None, 0),
        (3, 12, 4, 2, None, 1),
        (4, 13, 4, 7, None, 0),
        (5, 10, 5, 3, None, 0),
        (6, 12, 3, 1, None, 0),
        (7, 10, 6, 3, None, 0),
        (8, 11, 5, 4, None, 0),
    ],
    "access_restrictions": [(1, 5, 3), (2, 5, 2)],
    "resource_versions": [
        (1, 10, "v1", "first", 1, None, 3),
        (2, 10, "v2", "final", 2, None, 1),
    ],
}


@pytest.fixture
def company(catalog_of):
    return catalog_of(**COMPANY_TABLES)


def test_reports_for_one_department(company):
    grant_counts = tuples(
        access.grants_issued(company, 2), "employee_id", "granted_access_count"
    )
    assert grant_counts == [(3, 4), (2, 1), (4, 1), (8, 0)]
    assert tuples(access.grants_across_departments(company, 2)) == [
        (2, "Ops", 2),
        (2, "IT", 1),
    ]
    assert tuples(access.heavy_holders(company, 2)) == [(2, 4, "Cat Cole", 4)]


def test_reports_grouped_by_name_merge_duplicate_names(company):
    assert tuples(access.opt_outs(company)) == [("IT", 2, "Gus Abel, Eve Evans")]
    assert tuples(access.team_access(company)) == [
        ("HQ", "Ann Adams", "Ann Adams", 0),
        ("IT", "Bob Brown", "Cat Cole", 5),
        ("IT", "Bob Brown", "Bob Brown", 0),
        ("IT", "Bob Brown", "Gus Abel", 0),
        ("Ops", "Bob Brown", "Dan Diaz", 2),
    ]


def test_lookups_by_id(company):
    assert tuples(directory.department_info(company, 4)) == [
        (4, "IT", None, None, None)
    ]
    assert tuples(directory.department_info(company, 99)) == []
    assert tuples(directory.employee_details(company, 3)) == [
        (3, "Cat", "Cole", 1, 2, "IT", 2, 1)
    ]
    assert tuples(directory.employee_details(company, 7)) == []
    assert tuples(documents.employee_resources(company, 3), "resource_id") == [
        (11,),
        (10,),
    ]
    assert tuples(documents.shared_resources(company, 3), "title", "owner_name") == [
        ("Budget", "Ann Adams")
    ]
    assert tuples(documents.resource_versions(company, 10), "title", "created_by") == [
        ("v2", "Ann Adams"),
        ("v1", "Cat Cole"),
    ]


def test_lookup_accepts_dataframe_of_ids(spark, company):
    ids_df = spark.sql("VALUES (1), (3), (3), (99), (NULL)")
    actual_df = directory.department_info(company, ids_df)
    assert sorted(tuples(actual_df, "name", "first_name")) == [
        ("HQ", "Ann"),
        ("Ops", "Bob"),
    ]


def test_views_support_parameterised_sql(spark, company):
    register_views(company)
    statement = (
        "SELECT employee_id FROM employee_access_view WHERE access_count > :least"
    )
    assert tuples(spark.sql(statement, {"least": 1})) == [(4,), (5,)]


@pytest.mark.parametrize(
    "lookup",
    [
        directory.employee_details,
        documents.employee_resources,
        documents.shared_resources,
    ],
)
@pytest.mark.parametrize("employee_id", [99, None])
def test_lookup_rejects_unknown_employee(company, lookup, employee_id):
    with pytest.raises(RequestRefused, match="-20002: employee not found"):
        lookup(company, employee_id)


def test_grant_rules_are_evaluated_in_order(spark, tmp_path):
    cases = [
        ((99, 3, 1, 3), ("-20004", None)),
        ((10, 3, 99, 3), ("-20002", None)),
        ((10, 4, 1, 4), ("-20006", None)),  # Claiming to be the owner gives no rights.
        (
            (10, 3, 1, 2),
            ("-20006", None),
        ),  # The actor is a manager, but not the grantee's.
        ((10, 3, 1, 3), (None, 0)),
        ((10, 3, 1, 3), ("-20009", None)),
        ((11, 3, 8, 2), ("-20007", None)),  # The manager cannot override an opt-out.
        ((10, 3, 5, 3), ("-20008", None)),
        ((12, 1, 5, 2), (None, 1)),  # The manager overrides a restriction.
        ((10, 3, 4, 3), ("-20009", None)),
        ((12, 1, 7, 1), (None, 0)),  # The grantee has no department.
    ]
    argument_names = ["resource_id", "owner_id", "employee_id", "actor_id"]
    requests = [
        make_request(i, "grant_resource_access", **dict(zip(argument_names, ids)))
        for i, (ids, _) in enumerate(cases)
    ]
    folder = write_tables(tmp_path, **COMPANY_TABLES, requests=requests)
    actual_df = queries.grant_resource_access(spark, folder).orderBy("request_id")
    assert tuples(actual_df, "error_code", "is_manager_granted") == [
        expected for _, expected in cases
    ]


def test_requests_populate_empty_catalog(spark, tmp_path):
    steps = [
        (organisation.add_department, {"name": "Правление"}),
        (organisation.add_child_department, {"name": "Склад", "department_id": 1}),
        (
            organisation.add_employee,
            {"first_name": "Ия", "last_name": "Ким", "department_id": 2},
        ),
        (taxonomy.create_category, {"name": "Памятки"}),
        (taxonomy.create_tag, {"name": "Срочно"}),
        (content.add_resource, {"title": "Набросок", "owner_id": 1}),
        (
            content.create_resource_version,
            {"resource_id": 1, "title": "Опись", "actor_id": 1},
        ),
        (
            taxonomy.add_resource_category,
            {"resource_id": 1, "category_id": 1, "actor_id": 1},
        ),
        (taxonomy.add_tag_to_resource, {"resource_id": 1, "tag_id": 2, "actor_id": 1}),
    ]
    requests = [
        make_request(i, procedure.operation, **arguments)
        for i, (procedure, arguments) in enumerate(steps)
    ]
    requests_df = read_requests(spark, write_tables(tmp_path, requests=requests))
    catalog = Catalog.empty(spark)
    for procedure, _ in steps:
        catalog = apply_requests(catalog, requests_df, procedure).catalog

    assert tuples(search(catalog, "опись", category_id=1, tag_id=2), "owner_name") == [
        ("Ия Ким",)
    ]
    assert tuples(documents.category_resources(catalog, 1), "title") == [("Опись",)]
    assert search(catalog, "опись", category_id=13).isEmpty()
    assert catalog["audit_logs"].count() == len(steps)
