"""Tests for the output of the offboarding, deduplication and change feed jobs."""

import pytest

from grantbook import Catalog, read_output
from grantbook.jobs import feed, journal, upkeep
from grantbook.operators.changes import organisation
from grantbook.schema import TABLES
from tests.support.crowd import generate_tables
from tests.support.tables import (
    NOW,
    to_multiset,
    make_request,
    read_tables,
    tuples,
    write_chained_requests,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_offboarding_reassigns_to_nearest_remaining_manager(spark, tmp_path, output):
    folder = write_tables(
        tmp_path / "in",
        departments=[
            (1, "Top", 1),
            (2, "Mid", 99, 1),
            (3, "Low", 2, 2),
            (4, "Ring", 3, 4),
        ],
        employees=[(1, "A", "A", 1, 1), (2, "B", "B", 3, None), (3, "C", "C", 4, 1)],
        resources=[(1, "Handed over", 2), (2, "Stranded", 3)],
        resource_access=[(1, 1, 1, 2), (2, 2, 2, 3), (3, 2, 2, 3)],
        requests=[
            make_request(i, "remove_employee", employee_id=e)
            for i, e in enumerate([2, 3, 2, 99])
        ],
    )
    actions = tuples(upkeep.offboard_employees(spark, folder, output))
    saved = Catalog.open(spark, output)

    def collect_rows(table, *columns):
        return tuples(saved[table].orderBy(TABLES[table].key), *columns)

    assert collect_rows("departments", "manager_id") == [(1,), (99,), (1,), (3,)]
    assert collect_rows("resources", "owner_id", "updated_at") == [(1, NOW), (3, None)]
    assert collect_rows("employees", "allow_access", "updated_at") == [
        (1, None),
        (0, NOW),
        (0, NOW),
    ]
    assert (
        collect_rows("resource_access", "access_id") == [(1,)]
        and saved.issued["resource_access"] == 3
    )
    assert (
        to_multiset(tuples(saved[upkeep.OFFBOARDING_ACTIONS])) == to_multiset(actions)
        and len(actions) == 8
    )


def test_deduplication_preserves_access_and_archives_duplicates(
    spark, crowd, tmp_path, output
):
    tables = read_tables(crowd)
    tables["access_restrictions"].append(
        {**tables["access_restrictions"][0], "restriction_id": 99}
    )
    folder = write_tables(tmp_path, **tables)
    duplicates = tuples(upkeep.merge_duplicate_records(spark, folder, output))
    saved = Catalog.open(spark, output)
    canonical_tag_ids = {
        key: canonical_id
        for table, key, canonical_id in duplicates
        if table == "catalog_terms"
    }

    for name in (
        "catalog_terms",
        "resource_terms",
        "resource_access",
        "access_restrictions",
    ):
        key = TABLES[name].key
        canonical_ids = {
            row_id: canonical_id
            for table, row_id, canonical_id in duplicates
            if table == name
        }
        archived_rows = [
            (*r.values(), canonical_ids[r[key]])
            for r in tables[name]
            if r[key] in canonical_ids
        ]
        assert (
            to_multiset(tuples(saved[f"merged_{name}"]))
            == to_multiset(archived_rows)
            != {}
        )
        retained_rows = [row for row in tables[name] if row[key] not in canonical_ids]
        for link in retained_rows if name == "resource_terms" else []:
            if link["kind"] == "tag":
                link["term_id"] = canonical_tag_ids.get(
                    link["term_id"], link["term_id"]
                )
        assert to_multiset(tuples(saved[name])) == to_multiset(retained_rows)
    assert upkeep.merge_duplicate_records(spark, output).isEmpty()


def test_applying_change_feed_reproduces_new_snapshot(spark, crowd, tmp_path, output):
    old_tables = read_tables(crowd)
    other_tables = generate_tables(seed=2, requests=0)
    new_tables = {
        name: [
            *old_tables[name][2:6],
            *other_tables[name][6:],
            {**old_tables[name][0], table.key: 999},
        ]
        for name, table in TABLES.items()
        if name != "audit_logs"
    }
    new_folder = write_tables(tmp_path / "newer", **new_tables)
    assert feed.diff_snapshots(spark, new_folder, new_folder, output).isEmpty()
    changes = tuples(feed.diff_snapshots(spark, crowd, new_folder, output))

    expected = []
    for name in new_tables:
        before, after = (
            {row[TABLES[name].key]: row for row in snapshot[name]}
            for snapshot in (old_tables, new_tables)
        )
        expected += [
            (name, 1, "delete", []),
            (name, 2, "delete", []),
            (name, 999, "insert", []),
        ]
        for key in before.keys() & after.keys():
            if changed_columns := sorted(
                c for c, value in after[key].items() if before[key][c] != value
            ):
                expected.append((name, key, "update", changed_columns))
        for *row, change_type, _ in tuples(read_output(spark, output, name)):
            before[row[0]] = None if change_type == "delete" else row
        assert to_multiset(filter(None, before.values())) == to_multiset(
            new_tables[name]
        )
    assert to_multiset(changes) == to_multiset(expected)


def test_change_feed_applies_regular_and_chained_requests_by_default(
    spark, tmp_path, monkeypatch
):
    stages = [[organisation.add_employee], [organisation.remove_employee]]
    monkeypatch.setattr(journal, "ALL_PROCEDURES", stages)
    employee_fields = {"first_name": "A", "last_name": "B", "department_id": 1}
    add_requests = [make_request(i, "add_employee", **employee_fields) for i in (1, 2)]
    folder = write_tables(tmp_path, departments=[(1, "Unit")], requests=add_requests)
    write_chained_requests(
        folder, [make_request(3, "remove_employee", employee_id_ref=1)]
    )
    assert tuples(feed.diff_snapshots(spark, folder)) == [
        ("employees", 2, "insert", [])
    ]
