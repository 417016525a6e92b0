"""Test batch job outputs and idempotency on reruns."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from grantbook import Catalog, read_output
from grantbook.jobs import archive, direct, reporting, snapshot, workflows
from grantbook.schema import TABLES
from grantbook.sources.output import OutputFolder
from tests.support.tables import (
    SQL,
    to_multiset,
    read_tables,
    collect_dicts,
    run_sql,
    tuples,
    write_table,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def stored(crowd):
    return read_tables(crowd)


def get_inserted_rows(catalog, original_tables, name):
    key = TABLES[name].key
    return collect_dicts(
        catalog[name].where(f"{key} > {max(row[key] for row in original_tables[name])}")
    )


def test_loaded_snapshot_is_complete_consistent_and_queryable(
    spark, crowd, stored, output
):
    summary_df = snapshot.load_catalog_snapshot(spark, crowd, output)
    totals = {row["table_name"]: row for row in collect_dicts(summary_df)}
    catalog = Catalog.open(spark, output)
    rejected = collect_dicts(catalog[snapshot.QUARANTINE])

    for name, table in TABLES.items():
        rejected_ids = [
            json.loads(r["row"])[table.key] for r in rejected if r["table_name"] == name
        ]
        assert len(rejected_ids) == totals[name]["rows_rejected"]
        valid_rows = [row for row in stored[name] if row[table.key] not in rejected_ids]
        assert to_multiset(tuples(spark.table(name))) == to_multiset(valid_rows)
    assert all(row["error_message"] for row in rejected)
    assert catalog.issued == {name: row["last_id"] for name, row in totals.items()}
    assert set(
        tuples(snapshot.load_catalog_snapshot(spark, output), "rows_rejected")
    ) == {(0,)}


def test_compaction_rewrites_same_rows_to_new_sorted_files(
    spark, crowd, tmp_path, output
):
    changed_path = str(tmp_path / "changed")
    direct.import_grants(spark, crowd, changed_path)
    counts = dict(tuples(snapshot.compact_snapshot(spark, changed_path, output)))
    before = Catalog.open(spark, changed_path)
    after = Catalog.open(spark, output)

    assert before.issued.items() <= after.issued.items()
    for name in before.stored.parts:
        [part] = after.stored.parts[name]
        assert output in part
        assert to_multiset(tuples(after[name])) == to_multiset(tuples(before[name]))
    assert counts == {name: before[name].count() for name in TABLES}
    for name, sort_columns in {
        "resource_access": ["employee_id", "resource_id", "access_id"],
        "resource_versions": ["resource_id", "version_number", "version_id"],
        "resource_terms": ["kind", "term_id", "link_id"],
    }.items():
        files = sorted(Path(output).glob(f"data-*/{name}/*.parquet"))
        is_bucketed = after.stored.parts[name][0] in after.stored.buckets
        assert is_bucketed == (name == "resource_access")
        for source in files if is_bucketed else [files]:
            keys = [
                tuple(row.values())
                for row in pq.read_table(source, columns=sort_columns).to_pylist()
            ]
            assert keys == sorted(keys) != []


def test_reports_are_sorted_and_overwritten_on_rerun(spark, crowd, output):
    first_run = to_multiset(
        tuples(reporting.publish_access_reports(spark, crowd, output))
    )
    assert (
        to_multiset(tuples(reporting.publish_access_reports(spark, crowd, output)))
        == first_run
    )
    for name, [folder] in OutputFolder(spark, output).latest.parts.items():
        files = sorted(Path(folder.removeprefix("file:")).glob("*.parquet"))
        rows = [
            tuple(row.values())
            for file in files
            for row in pq.read_table(file).to_pylist()
        ]
        assert rows == run_sql(crowd, SQL[name])[1]
    assert spark.catalog.tableExists("resource_access_view")


def test_export_is_overwritten_on_rerun(spark, crowd, tmp_path, output):
    reporting.resource_catalog_export(spark, crowd, output)
    smaller_input = write_tables(tmp_path / "smaller", resources=[(1, "Only", 1)])
    reporting.resource_catalog_export(spark, smaller_input, output)
    assert tuples(read_output(spark, output, "documents"), "title", "tags") == [
        ("Only", [])
    ]


def test_open_departments_assigns_each_new_employee_to_new_department(
    spark, crowd, stored, output
):
    results = collect_dicts(workflows.open_departments(spark, crowd, output))
    assert workflows.open_departments(spark, output, output, crowd).isEmpty()
    catalog = Catalog.open(spark, output)

    completed = [row for row in results if row["rows_added"] == 2]
    expected = {
        (row["new_employee_id"], row["new_department_id"], 1) for row in completed
    }
    new_employees = get_inserted_rows(catalog, stored, "employees")
    assert {
        (e["employee_id"], e["department_id"], e["allow_access"]) for e in new_employees
    } == expected
    rows_added = sum(row["rows_added"] for row in results)
    assert (
        len(new_employees) + len(get_inserted_rows(catalog, stored, "departments"))
        == rows_added
    )
    assert len(get_inserted_rows(catalog, stored, "audit_logs")) == rows_added


def test_published_document_has_version_category_and_tag(spark, crowd, stored, output):
    published_df = workflows.publish_documents(spark, crowd, output).where(
        "error_code IS NULL"
    )
    published = {row["new_resource_id"]: row for row in collect_dicts(published_df)}
    catalog = Catalog.open(spark, output)
    owners = {
        row["resource_id"]: row["owner_id"]
        for row in get_inserted_rows(catalog, stored, "resources")
    }
    terms = {row["term_id"]: row for row in collect_dicts(catalog["catalog_terms"])}
    versions = get_inserted_rows(catalog, stored, "resource_versions")
    links = get_inserted_rows(catalog, stored, "resource_terms")

    assert owners.keys() == published.keys()
    assert sorted(version["resource_id"] for version in versions) == sorted(owners)
    assert {version["version_number"] for version in versions} == {1}
    assert len({link["link_id"] for link in links}) == 2 * len(published)
    for link in links:
        term = terms[link["term_id"]]
        resource_id = link["resource_id"]
        assert (link["kind"], link["assigned_by"]) == (
            term["kind"],
            owners[resource_id],
        )
        assert (
            term["kind"] == "category"
            or term["name"] == published[resource_id]["tag_name"]
        )
    new_tag_count = sum(row["tag_created"] for row in published.values())
    assert len(get_inserted_rows(catalog, stored, "catalog_terms")) == new_tag_count > 0
    log_ids = {
        row["log_id"] for row in get_inserted_rows(catalog, stored, "audit_logs")
    }
    assert len(log_ids) == 4 * len(published) + new_tag_count


@pytest.mark.parametrize(
    ("job", "name"),
    [(direct.import_employees, "employees"), (direct.import_grants, "resource_access")],
)
def test_import_appends_valid_rows_once_and_quarantines_invalid_rows(
    spark, crowd, stored, output, job, name
):
    result_df = job(spark, crowd, output)
    assert job(spark, output, output, crowd).isEmpty()
    catalog = Catalog.open(spark, output)

    valid_df = result_df.where("error_code IS NULL").drop("request_id", "error_code")
    original_rows = [
        [row[column] for column in valid_df.columns] for row in stored[name]
    ]
    assert to_multiset(tuples(catalog[name], *valid_df.columns)) == to_multiset(
        original_rows + tuples(valid_df)
    )
    rejected_df = result_df.where("error_code IS NOT NULL")
    assert to_multiset(
        tuples(catalog[f"rejected_{name}"], *result_df.columns)
    ) == to_multiset(tuples(rejected_df))
    assert (catalog.issued[name],) == max(tuples(result_df, TABLES[name].key))


def test_transfers_update_only_the_department(spark, crowd, stored, output):
    direct.transfer_employees(spark, crowd, output)
    catalog = Catalog.open(spark, output)
    unchanged_columns = [
        "employee_id",
        "first_name",
        "last_name",
        "allow_access",
        "created_at",
    ]
    original_rows = [
        [row[column] for column in unchanged_columns] for row in stored["employees"]
    ]
    assert to_multiset(tuples(catalog["employees"], *unchanged_columns)) == to_multiset(
        original_rows
    )
    assert set(tuples(catalog["rejected_transfers"], "error_code")) == {
        ("FK_PARENT_MISSING",)
    }


def test_purge_deletes_exactly_the_reported_grants(spark, crowd, stored, output):
    purged_ids = {
        key for (key,) in tuples(direct.purge_grants(spark, crowd, output), "access_id")
    }
    remaining = [
        row for row in stored["resource_access"] if row["access_id"] not in purged_ids
    ]
    assert purged_ids
    assert to_multiset(
        tuples(Catalog.open(spark, output)["resource_access"])
    ) == to_multiset(remaining)
    assert direct.purge_grants(spark, output, requests=crowd).isEmpty()
    assert read_tables(crowd) == stored


def test_archives_each_log_entry_exactly_once(spark, crowd, stored, tmp_path, output):
    log = stored["audit_logs"]
    archive.archive_audit_log(
        spark, write_tables(tmp_path / "early", audit_logs=log[::2]), output
    )
    # Simulate output left by a run that fails after a task finishes but before the job commits.
    uncommitted_path = (
        "_temporary/0/task_202501010000_0001_m_000000/log_day=unknown/part-0.parquet"
    )
    write_table(Path(output, uncommitted_path), "audit_logs", log[1:2])

    for _ in range(2):
        daily_counts = dict(
            tuples(
                archive.archive_audit_log(spark, crowd, output), "log_day", "entries"
            )
        )
        assert daily_counts == Counter(
            str(row["performed_at"] or "unknown")[:10] for row in log
        )
    assert to_multiset(
        tuples(archive.read_archive(spark, output).drop("log_day"))
    ) == to_multiset(log)
    assert {path.name for path in Path(output).glob("log_day=*")} == {
        f"log_day={d}" for d in daily_counts
    }
