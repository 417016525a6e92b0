"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

from grantbook import Catalog
from grantbook.operators.reports import audiences, storage
from tests.support.tables import to_multiset, read_tables, run_sql, tuples


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.03 * exact, 1)


def test_department_audience(spark, sample):
    _, rows = run_sql(
        sample,
        """SELECT department_id, count(*), count(DISTINCT g.employee_id)
           FROM resource_access AS g JOIN resources USING (resource_id)
           JOIN employees ON employees.employee_id = owner_id
           WHERE department_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    estimates = sorted(
        tuples(audiences.estimate_department_audience(Catalog.open(spark, sample)))
    )
    for estimated, exact in zip(estimates, rows, strict=True):
        assert estimated[:2] == exact[:2]
        assert is_close(estimated[2], exact[2])


def test_rolling_active_employees_with_date_gaps(spark, crowd):
    actors = defaultdict(list)
    for row in read_tables(crowd)["audit_logs"]:
        if row["performed_at"] and row["performed_by"]:
            actors[row["performed_at"].date()].append(row["performed_by"])

    rows = tuples(
        audiences.estimate_rolling_active_employees(Catalog.open(spark, crowd))
    )
    assert {day: entries for day, entries, *_ in rows} == {
        d: len(a) for d, a in actors.items()
    }
    for day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            active_ids = {
                a
                for d in actors
                if 0 <= (day - d).days < window_days
                for a in actors[d]
            }
            assert is_close(estimate, len(active_ids))


def test_high_cardinality_estimates_ignore_order_and_duplicates(catalog_of):
    days = [datetime(2024, 1, 1) + timedelta(days=i % 3) for i in range(30_000)]
    log = [(i, "add", "tag", 1, i, day) for i, day in enumerate(days)]
    baseline, reordered = (
        tuples(
            audiences.estimate_rolling_active_employees(
                catalog_of(audit_logs=rows)
            ).drop("entries")
        )
        for rows in (log, log[::-1] + log[:5000])
    )
    assert to_multiset(baseline) == to_multiset(reordered)
    for day, daily, weekly, _ in baseline:
        assert is_close(daily, 10_000)
        assert is_close(weekly, 10_000 * day.day)


def test_size_quantiles_are_observed_values_within_rank_tolerance(catalog_of):
    sizes = sorted(i**3 % 10**11 for i in range(40_000))
    files = [
        (i, 1, "f", size, [" Text/CSV", "text/csv "][i % 2])
        for i, size in enumerate(sizes)
    ]
    files += [(-1, 1, "f", -1, "text/csv"), (-2, 1, "f", 5, None), (-3, 1, "f", 5, " ")]
    csv, unknown = sorted(
        tuples(storage.estimate_size_quantiles(catalog_of(resource_files=files)))
    )

    assert unknown == ("unknown", 2, 5, 5, 5, 5)
    assert csv[:3] == ("text/csv", len(sizes), sizes[-1])
    for quantile, size in zip((0.5, 0.9, 0.99), csv[3:], strict=True):
        assert bisect_left(sizes, size) < bisect_right(sizes, size)
        assert (
            abs(bisect_right(sizes, size) - quantile * len(sizes)) <= len(sizes) / 1000
        )
