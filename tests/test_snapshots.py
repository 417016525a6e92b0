"""Tests for output folders and catalog snapshots."""

import shutil

import pytest
from pyspark.errors import AnalysisException, PySparkException

from grantbook import Catalog, read_output
from grantbook.sources.output import OutputFolder
from tests.support.tables import tuples, write_tables


def test_failed_commit_publishes_no_tables(spark, tmp_path):
    folder = str(tmp_path)
    failing_df = spark.range(1).selectExpr(
        "IF(id = 0, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException):
        OutputFolder(spark, folder).commit(
            replace={"a": spark.range(5), "b": failing_df}
        )
    with pytest.raises(FileNotFoundError):
        read_output(spark, folder, "a")

    OutputFolder(spark, folder).commit(replace={"a": spark.range(2)})
    with pytest.raises(PySparkException):
        OutputFolder(spark, folder).commit(
            replace={"a": spark.range(5), "b": failing_df}
        )
    assert read_output(spark, folder, "a").count() == 2


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = OutputFolder(spark, str(tmp_path))
    second_writer = OutputFolder(spark, str(tmp_path))
    first_writer.commit(replace={"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit(replace={"a": spark.range(2)})


def test_output_folder_can_be_copied(spark, tmp_path):
    OutputFolder(spark, str(tmp_path / "a")).commit(replace={"t": spark.range(3)})
    shutil.copytree(tmp_path / "a", tmp_path / "the copy")
    copied_df = read_output(spark, str(tmp_path / "the copy"), "t")
    assert copied_df.count() == 3
    assert all("copy" in file for file in copied_df.inputFiles())


def test_saving_appended_rows_reuses_existing_parts(catalog_of):
    catalog = catalog_of(departments=[(1, "A")], employees=[(1, "B", "C")])
    new_rows_df = catalog["departments"].selectExpr(
        "2L AS department_id", "* EXCEPT (department_id)"
    )
    saved = catalog.with_rows("departments", new_rows_df).save()

    assert sorted(tuples(saved["departments"], "department_id")) == [(1,), (2,)]
    assert saved.stored.parts["departments"][:-1] == catalog.stored.parts["departments"]
    assert saved.stored.parts["employees"] == catalog.stored.parts["employees"]


def test_catalog_casts_dataframes_to_declared_schema(spark):
    departments_df = spark.sql(
        "SELECT '4' AS department_id, 'A' AS name, 1 AS manager_id, NULL AS parent_id"
    )
    catalog = Catalog.of(spark, departments=departments_df)
    assert tuples(catalog["departments"]) == [(4, "A", 1, None)]
    assert catalog.last_ids(["departments", "employees"]) == {
        "departments": 4,
        "employees": 0,
    }


def test_only_audit_log_is_optional_in_export(spark, tmp_path):
    catalog = Catalog.open(
        spark, write_tables(tmp_path, without=["audit_logs", "employees"])
    )
    assert catalog["audit_logs"].isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        catalog["employees"]
