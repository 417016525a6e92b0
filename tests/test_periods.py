"""Test access periods against hand-computed results using synthetic audit log entries."""

from datetime import datetime

from grantbook import read_output
from grantbook.jobs.reporting import build_access_history
from grantbook.operators.reviews.periods import filter_overlapping_periods
from tests.support.tables import to_multiset, tuples, write_tables


def day(day_of_month):
    return datetime(2024, 3, day_of_month)


def test_merges_overlapping_and_adjacent_grant_periods(
    spark, tmp_path, as_on_a_cluster
):
    # Grant ID -> (grantee, grant day, revocation days).
    logged_grants = {
        1: (1, 1, [3, 9]),
        2: (1, 3, [5]),
        3: (1, 4, [4]),
        4: (1, 6, [2, 6]),
        5: (1, 8, []),
        6: (2, 1, [2]),
        7: (3, 1, [10]),
        91: (3, 20, [21]),
    }
    entries = [("grant", 8, day(1), "access granted to resource 7 for employee")]
    for key, (grantee, grant_day, revoke_days) in logged_grants.items():
        details = f"access granted to resource 7 for employee {grantee}"
        entries += [("grant", key, day(grant_day), details)]
        entries += [
            ("revoke", key, day(revoke_day), "access revoked")
            for revoke_day in revoke_days
        ]
    log = [
        (i, action, "access", key, 1, ts, text)
        for i, (action, key, ts, text) in enumerate(entries * 2)
    ]
    stored_grants = [(90, 7, 2, 1, None), (91, 7, 3, 1, day(10))]
    folder = write_tables(
        tmp_path / "in", resource_access=stored_grants, audit_logs=log
    )
    output = str(tmp_path / "out")

    assert build_access_history(
        spark, write_tables(tmp_path / "empty"), output
    ).isEmpty()
    for _ in range(2):
        build_access_history(spark, folder, output)
    history_df = read_output(spark, output, "access_history")
    assert to_multiset(tuples(history_df)) == to_multiset(
        [
            (7, 1, day(1), day(5), 3, False),
            (7, 1, day(6), day(6), 1, False),
            (7, 1, day(8), None, 1, False),
            (7, 2, None, None, 2, True),
            (7, 3, day(1), None, 2, True),
        ]
    )
    assert sorted(
        tuples(filter_overlapping_periods(history_df, day(7)), "employee_id")
    ) == [(2,), (3,)]
    assert (
        filter_overlapping_periods(history_df, day(5), day(6))
        .where("employee_id = 1")
        .count()
        == 2
    )
