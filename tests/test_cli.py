"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from grantbook import Catalog, cli
from grantbook.operators.lookups.search import search
from tests.support.tables import SQL, to_multiset, run_sql, tuples


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        cli.main([*args, "--save", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_parameters_become_typed_options():
    command = ["manager_access_review", "in", "--as-of", "2024-06-01"]
    args = cli.build_parser().parse_args(command)
    assert (args.folder, args.as_of) == ("in", datetime(2024, 6, 1))


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.ENTRY_POINTS)


def test_save_option_writes_result(spark, crowd, tmp_path):
    cli.main(["get_department_info", crowd, "--save", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 12


def test_sql_command_queries_views(spark, crowd, capsys):
    cli.main(["sql", crowd, "SELECT count(*) * 111 FROM tags WHERE tag_id > 0"])
    assert "999" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("grants_issued_by_employee", "department_id"),
        ("get_department_info", "department_id"),
        ("get_category_resources", "category_id"),
        ("get_resource_versions", "resource_id"),
    ],
)
def test_id_option_filters_result(crowd, run, name, key):
    _, expected = run_sql(crowd, f"FROM ({SQL[name]}) WHERE {key} = 2")
    assert (
        to_multiset(tuples(run(name, crowd, f"--{key.replace('_', '-')}", "2")))
        == to_multiset(expected)
        != {}
    )


def test_unknown_employee_id_returns_error_code(crowd, run):
    assert tuples(
        run("get_employee_details", crowd, "--employee-id", "99"), "error_code"
    ) == [("-20002",)]


def test_search_command_matches_python_api(spark, crowd, run):
    actual_df = run(
        "search_resources",
        crowd,
        "--search-text",
        "g_IDE",
        "--created-to",
        "2024-03-31",
    )
    expected_df = search(
        Catalog.open(spark, crowd), "guide", created_to=datetime(2024, 3, 31)
    )
    assert (
        tuples(actual_df.orderBy("position"), *expected_df.columns)
        == tuples(expected_df)
        != []
    )


def test_job_can_rerun_or_extend_output_but_not_overwrite_other_jobs(
    spark, crowd, tmp_path
):
    output_args = ["--output", str(tmp_path)]
    for _ in range(2):
        cli.main(["add_employee", crowd, *output_args])
    employee_count = Catalog.open(spark, str(tmp_path))["employees"].count()
    with pytest.raises(FileExistsError, match="add_resource .* add_employee"):
        cli.main(["add_resource", crowd, *output_args])
    cli.main(["add_resource", str(tmp_path), "--requests", crowd, *output_args])
    assert (
        Catalog.open(spark, str(tmp_path))["employees"].count() == employee_count > 60
    )
