"""Test that sliced ordering matches window functions while splitting large groups across tasks."""

import pytest

from grantbook.plans.ordering import (
    MIN_SLICE_ROWS_CONF,
    SLICE_COLUMN,
    with_row_number,
    with_running_values,
    assign_slices,
)
from tests.support.tables import to_multiset, tuples

SORT_COLUMNS = ["score", "id"]


@pytest.fixture
def rows(spark, configure):
    """Return skewed data (half in group 0, a quarter in a null group) with tied and null scores."""
    configure({MIN_SLICE_ROWS_CONF: "50"})
    return spark.range(6000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 301 END AS team",
        "nullif(pmod(hash(id), 40), 0) AS score",
        "IF(id % 701 = 0, string(id), NULL) AS rare",
    )


@pytest.mark.parametrize("by", [["team"], []], ids=["grouped", "ungrouped"])
def test_running_values_match_window_functions(rows, by):
    window = f"PARTITION BY {by[0] if by else 'id < 0'} ORDER BY score, id"
    expected_df = rows.selectExpr(
        "*",
        f"sum(id % 5 - 2) OVER ({window})",
        f"lag(id) OVER ({window})",
        f"lag(rare) IGNORE NULLS OVER ({window})",
    )
    actual_df = with_running_values(
        rows,
        by,
        SORT_COLUMNS,
        totals={"t": "id % 5 - 2"},
        previous={"p": "id", "r": "rare"},
    )
    assert to_multiset(tuples(actual_df)) == to_multiset(tuples(expected_df))


def test_skewed_group_is_split_into_small_slices(rows):
    sliced_df, was_split = assign_slices(rows, ["team"], SORT_COLUMNS)
    sizes = [
        size
        for (size,) in tuples(sliced_df.groupBy("team", SLICE_COLUMN).count(), "count")
    ]
    assert was_split
    assert max(sizes) < 6000 / 15


def test_row_numbers_do_not_depend_on_partitioning(rows):
    single_partition_df, multi_partition_df = (
        with_row_number(rows.repartition(n), "n", [], SORT_COLUMNS) for n in (1, 13)
    )
    assert to_multiset(tuples(single_partition_df)) == to_multiset(
        tuples(multi_partition_df)
    )


def test_row_number_handles_empty_input(rows):
    assert with_row_number(rows.where("id < 0"), "n", ["team"], SORT_COLUMNS).isEmpty()
