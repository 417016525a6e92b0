"""Test access reviews on a small catalog against hand-computed results."""

from datetime import date, datetime

import pytest

from grantbook.cli import ENTRY_POINTS
from tests.support.tables import to_multiset, tuples, write_tables

LONG_AGO, MAY, JUNE, JULY = datetime(2023, 1, 1), *(
    datetime(2024, month, 1) for month in (5, 6, 7)
)

EXPECTED = {
    "effective_access": [
        (1, 1, True, 0, None, False),
        (1, 2, False, 1, LONG_AGO, False),
        (1, 3, False, 2, JUNE, True),
    ],
    "audit_stored_grants": [
        (2, False, False, True, False, False, False),
        (3, False, False, True, True, True, True),
        (4, True, True, False, False, False, False),
    ],
    "manager_access_review": [(1, 1, 2, 2, None, 731), (4, 9, 4, None, None, None)],
    "activity_without_access": [
        ("comment", 1, 1, 3, MAY, "before_grant"),
        ("version", 2, 1, 4, MAY, "no_grant"),
    ],
    "grant_provenance": [(1, 1, 2, 1), (2, 1, 3, 2), (3, 1, 3, 1), (4, 9, 4, None)],
    "reconcile_grants_with_log": [
        (1, "revoked_but_stored", None),
        (2, "wrong_actor", 1),
        (3, "unlogged", None),
        (8, "vanished", 4),
    ],
    "logged_grants_by_day": [
        (1, date(2024, 6, 1), 2, 0, 2),
        (1, date(2024, 7, 1), 0, 1, 1),
    ],
    "check_version_history": [(1, 3, 3, 1, 1, 1, True)],
    "comment_version_as_of": [(1, 1, 2, 3, 2), (2, 1, None, None, None)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a test catalog with one document, owned by employee 1.

    Employee 2 manages employee 3, who has opted out and has a restriction against employee 1.
    """
    grant_details = "access granted to resource 1 for employee 3"
    return write_tables(
        tmp_path_factory.mktemp("reviews"),
        departments=[(1, "Unit", 2)],
        employees=[
            (1, "A", "A"),
            (2, "B", "B", 1, 1),
            (3, "C", "C", 1, 0),
            (4, "D", "D"),
        ],
        resources=[(1, "Plan", 1)],
        resource_access=[
            (1, 1, 2, 1, LONG_AGO, 0),
            (2, 1, 3, 2, JUNE, 1),
            (3, 1, 3, 1, JULY, 1),
            (4, 9, 4, 1, None, 0),
        ],
        access_restrictions=[(1, 3, 1)],
        resource_versions=[
            (1, 1, "Plan", None, 1, JUNE, 1),
            (2, 1, "Plan", None, 3, MAY, 4),
            (3, 1, "plan", None, 3, JULY, 1),
        ],
        resource_comments=[(1, 1, 3, "Early", MAY), (2, 1, 3, "Undated")],
        audit_logs=[
            (1, "grant", "access", 2, 1, JUNE, grant_details),
            (2, "grant", "access", 7, 1, JUNE, grant_details),
            (3, "revoke", "access", 7, 1, JULY),
            (4, "grant", "access", 8, 1, None, grant_details),
            (5, "revoke", "access", 1, 1, JULY),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_review_returns_expected_rows(spark, folder, name):
    assert to_multiset(tuples(ENTRY_POINTS[name](spark, folder))) == to_multiset(
        EXPECTED[name]
    )
