"""Tests that batches match serial execution and are applied exactly once."""

import threading
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import pytest

from grantbook import Catalog, read_requests
from grantbook.jobs import journal
from grantbook.operators.changes import access, content, organisation, queries
from grantbook.operators.changes.batch import apply_requests
from grantbook.operators.changes.settlement import FixedPointValidator
from grantbook.plans.concurrency import run_in_parallel
from grantbook.schema import TABLES
from grantbook.sources.catalog import AUDIT_LOG, OUTCOMES
from tests.support.crowd import generate_chained_requests, generate_tables
from tests.support.serial import SerialCatalog
from tests.support.tables import (
    to_multiset,
    make_request,
    read_tables,
    tuples,
    write_chained_requests,
    write_tables,
)

PROCEDURES = [procedure for stage in journal.ALL_PROCEDURES for procedure in stage]
PLAN_ARGUMENTS = {"resource_id": "plan", "actor_id": "ann"}


def assert_matches_serial(catalog, folder, procedures, chained=None):
    tables = read_tables(folder)
    requests = tables["requests"] + (chained or [])
    serial = SerialCatalog(tables, chained is not None)
    serial.replay(requests, {procedure.operation for procedure in procedures})
    outcomes = tuples(
        catalog[OUTCOMES], "request_id", "accepted", "error_code", "error_message"
    )
    codes = serial.error_codes.items()
    assert to_multiset(outcomes) == to_multiset(
        (i, code is None, code, serial.messages[i]) for i, code in codes
    )
    for name in {
        effect.table for procedure in procedures for effect in procedure.effects
    }:
        assert to_multiset(tuples(catalog[name], *TABLES[name].columns)) == to_multiset(
            serial.tables[name]
        ), name
    return serial


@pytest.mark.parametrize(
    "procedure", PROCEDURES, ids=lambda procedure: procedure.operation
)
def test_single_procedure_matches_serial(spark, crowd, procedure):
    result = apply_requests(
        Catalog.open(spark, crowd), read_requests(spark, crowd), procedure
    )
    serial = assert_matches_serial(result.catalog, crowd, [procedure])
    assert None in serial.error_codes.values()


def build_chained_requests(first_id):
    """Build a sequence of requests that reference the ids generated by earlier ones."""
    steps = {
        "unit": ("add_department", {"name": "IT"}),
        "team": ("add_child_department", {"name": "Dev", "department_id": "unit"}),
        "ann": (
            "add_employee",
            {"first_name": "A", "last_name": "B", "department_id": "team"},
        ),
        "desk": (
            "add_child_department",
            {"name": "QA", "department_id": "team", "manager_id": "ann"},
        ),
        "bob": (
            "add_employee",
            {"first_name": "C", "last_name": "D", "department_id": "desk"},
        ),
        "temp": (
            "add_employee",
            {"first_name": "E", "last_name": "F", "department_id": "desk"},
        ),
        "plan": ("add_resource", {"title": "Plan", "owner_id": "ann"}),
        "note": ("add_resource", {"title": "Note", "owner_id": "ann"}),
        "v1": (
            "create_resource_version",
            {"resource_id": "plan", "title": "P", "actor_id": "ann"},
        ),
        "shelf": ("create_category", {"name": "Shelf"}),
        "label": ("create_tag", {"name": "Label"}),
        "filed": ("add_resource_category", {**PLAN_ARGUMENTS, "category_id": "shelf"}),
        "tagged": ("add_tag_to_resource", {**PLAN_ARGUMENTS, "tag_id": "label"}),
        "grant": (
            "grant_resource_access",
            {**PLAN_ARGUMENTS, "owner_id": "ann", "employee_id": "bob"},
        ),
        "remark": (
            "add_comment",
            {"resource_id": "plan", "actor_id": "bob", "body": "Hm"},
        ),
        "edit": (
            "update_comment",
            {"comment_id": "remark", "actor_id": "bob", "body": "Yes"},
        ),
        "revoke": ("revoke_resource_access", {"access_id": "grant", "actor_id": "ann"}),
        "block": (
            "add_access_restriction",
            {"employee_id": "bob", "target_id": "temp"},
        ),
        "unblock": (
            "remove_access_restriction",
            {"restriction_id": "block", "actor_id": "bob"},
        ),
        "unfile": ("remove_resource_category", {"link_id": "filed"}),
        "clear": ("delete_category", {"category_id": "shelf"}),
        "bin": ("remove_resource", {"resource_id": "note", "actor_id": "ann"}),
        "leave": ("remove_employee", {"employee_id": "temp"}),
    }
    ids = {step: first_id + i for i, step in enumerate(steps)}
    return [
        make_request(
            ids[step],
            op,
            **{k + "_ref" * (v in ids): ids.get(v, v) for k, v in values.items()},
        )
        for step, (op, values) in steps.items()
    ]


def stop_after_first_save(monkeypatch, output):
    original_save = Catalog.save

    def save_then_interrupt(catalog, target, job):
        saved = original_save(catalog, target, job)
        if target.uri.endswith(output) and target.commits == 1:
            raise InterruptedError
        return saved

    monkeypatch.setattr(Catalog, "save", save_then_interrupt)


def test_full_journal_matches_serial_with_and_without_interruption(
    spark, tmp_path, monkeypatch
):
    tables = generate_tables(seed=1)
    tables["requests"] = [
        {**r, "request_id": 2 * r["request_id"]} for r in tables["requests"]
    ]
    folder = write_tables(tmp_path / "in", **tables)
    chained = write_chained_requests(
        folder, generate_chained_requests(2, tables) + build_chained_requests(6000)
    )
    run = partial(journal.process_request_journal, spark, folder, chained=folder)
    uninterrupted_output = str(tmp_path / "whole")
    resumed_output = str(tmp_path / "cut")
    stop_after_first_save(monkeypatch, resumed_output)

    def interrupt_and_resume():
        with pytest.raises(InterruptedError):
            run(resumed_output, batch_size=1400)
        assert (
            Catalog.open(spark, resumed_output)[OUTCOMES]
            .where("request_id >= 2500")
            .isEmpty()
        )
        run(resumed_output, batch_size=1400)

    run_in_parallel([partial(run, uninterrupted_output), interrupt_and_resume])
    for output in (uninterrupted_output, resumed_output):
        serial = assert_matches_serial(
            Catalog.open(spark, output), folder, PROCEDURES, chained
        )
    assert {
        serial.error_codes[row["request_id"]] for row in build_chained_requests(6000)
    } == {None}


@pytest.mark.parametrize("batch_size", [1, 100])
def test_request_can_reference_newly_generated_id(
    spark, tmp_path, monkeypatch, batch_size
):
    stages = [[organisation.add_employee, organisation.add_department]]
    monkeypatch.setattr(journal, "ALL_PROCEDURES", stages)
    employee_args = {"first_name": "A", "last_name": "B", "department_id": 1}
    requests = [make_request(i, "add_employee", **employee_args) for i in (1, 10**9)]
    requests.append(make_request(5, "add_department", name="A"))
    folder = write_tables(tmp_path, requests=requests)
    outcomes_df = journal.process_request_journal(spark, folder, batch_size=batch_size)
    actual = sorted(tuples(outcomes_df, "request_id", "error_code", "entity_id"))
    assert actual == [(1, "-20001", None), (5, None, 1), (10**9, None, 2)]


def test_later_passes_do_not_rescan_large_tables(spark, crowd, monkeypatch):
    original_validate = FixedPointValidator._judge
    pass_counts = Counter()
    scanned_files = defaultdict(set)
    writer_cls = type(spark.range(1).write)
    thread_state = threading.local()
    original_write = writer_cls.parquet

    def count_passes(self, procedure, *args):
        pass_counts[procedure] += 1
        thread_state.again = pass_counts[procedure] > 1
        return original_validate(self, procedure, *args)

    def record_input_files(self, path):
        scanned_files[getattr(thread_state, "again", False)].update(
            self._df.inputFiles()
        )
        original_write(self, path)

    monkeypatch.setattr(FixedPointValidator, "_judge", count_passes)
    monkeypatch.setattr(writer_cls, "parquet", record_input_files)
    stages = [content.remove_resource, content.create_resource_version]
    apply_requests(Catalog.open(spark, crowd), read_requests(spark, crowd), *stages)
    first_scans, later_scans = (
        {Path(f).stem for f in scanned_files[is_later] if crowd in f}
        for is_later in (False, True)
    )
    assert {"resources", "resource_versions", "resource_comments"} <= first_scans
    assert scanned_files[True] and later_scans <= {"employees"}


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.grant_resource_access, "resource_access"),
        (queries.create_resource_version, "resource_versions"),
        (queries.attach_file, "resource_files"),
    ],
)
def test_append_does_not_rewrite_existing_rows(spark, crowd, tmp_path, job, table):
    new_ids = tuples(
        job(spark, crowd, str(tmp_path)).where("error_code IS NULL"), "new_id"
    )
    key, [written_path] = TABLES[table].key, tmp_path.glob(f"data-*/{table}")
    assert to_multiset(
        tuples(spark.read.parquet(str(written_path)), key)
    ) == to_multiset(new_ids)
    stored_ids = tuples(Catalog.open(spark, crowd)[table], key)
    assert to_multiset(
        tuples(Catalog.open(spark, str(tmp_path))[table], key)
    ) == to_multiset(stored_ids + new_ids)


def test_access_changes_output_matches_serial(spark, crowd, tmp_path):
    journal.apply_access_changes(spark, crowd, str(tmp_path))
    revocations = [access.restrict_access, access.revoke_resource_access]
    procedures = [*revocations, access.grant_resource_access]
    assert_matches_serial(Catalog.open(spark, str(tmp_path)), crowd, procedures)


def test_interdependent_deletes_and_grants_match_serial(
    spark, tmp_path, as_on_a_cluster
):
    grant_args = {"resource_id": 1, "owner_id": 1, "actor_id": 1}
    folder = write_tables(
        tmp_path,
        employees=[(key, "A", "B") for key in (1, 2, 3)],
        resources=[(1, "Plan", 1)],
        requests=[
            make_request(1, "grant_resource_access", **grant_args, employee_id=2),
            make_request(2, "remove_employee", employee_id=2),
            make_request(3, "remove_employee", employee_id=3),
            make_request(4, "grant_resource_access", **grant_args, employee_id=3),
            make_request(5, "remove_resource", resource_id=1, actor_id=1),
            make_request(6, "remove_employee", employee_id=2),
            make_request(7, "grant_resource_access", **grant_args, employee_id=1),
        ],
    )
    stages = [
        organisation.remove_employee,
        content.remove_resource,
        access.grant_resource_access,
    ]
    result = apply_requests(
        Catalog.open(spark, folder), read_requests(spark, folder), stages
    )
    serial = assert_matches_serial(result.catalog, folder, stages)
    assert list(serial.error_codes.values()) == [
        *(None, "FK_CHILD_EXISTS", None, "-20002"),
        *(None, None, "-20004"),
    ]


def test_transfers_cannot_be_interleaved_with_grants(spark, crowd):
    stages = [organisation.update_employee, access.grant_resource_access]
    with pytest.raises(ValueError, match="update_employee"):
        apply_requests(Catalog.open(spark, crowd), read_requests(spark, crowd), *stages)


def test_journal_resumes_and_processes_late_arriving_requests(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "ALL_PROCEDURES", [[organisation.add_department]])
    requests = [
        make_request(i, "add_department", name=f"Unit {i}") for i in range(10, 19)
    ]
    folder = write_tables(tmp_path / "in", requests=requests)
    output = str(tmp_path / "out")
    stop_after_first_save(monkeypatch, output)
    with pytest.raises(InterruptedError):
        journal.process_request_journal(spark, folder, output, batch_size=3)
    assert 0 < Catalog.open(spark, output)["departments"].count() < len(requests)

    journal.process_request_journal(spark, folder, output, batch_size=3)
    late_request = make_request(5, "add_department", name="Late")
    updated_folder = write_tables(
        tmp_path / "more", requests=[*requests, late_request, late_request]
    )
    outcomes_df = journal.process_request_journal(
        spark, folder, output, requests=updated_folder
    )

    assert sorted(tuples(outcomes_df, "request_id")) == [
        (i,) for i in (5, *range(10, 19))
    ]
    departments_df = Catalog.open(spark, output)["departments"].orderBy("department_id")
    assert tuples(departments_df, "name") == [
        (row["name"],) for row in [*requests, late_request]
    ]


def test_reapplying_journal_is_idempotent(spark, crowd, tmp_path):
    output = str(tmp_path)
    queries.add_resource(spark, crowd, output)
    first = Catalog.open(spark, output)
    assert queries.add_resource(spark, output, output, requests=crowd).isEmpty()
    second = Catalog.open(spark, output)
    for name in ("resources", AUDIT_LOG, OUTCOMES):
        assert to_multiset(tuples(second[name])) == to_multiset(tuples(first[name]))


def test_deleted_row_id_is_not_reused(spark, tmp_path):
    folder = write_tables(
        tmp_path / "in",
        departments=[(1, "Unit")],
        employees=[(7, "A", "B")],
        requests=[
            make_request(1, "remove_employee", employee_id=7),
            make_request(
                2, "add_employee", first_name="C", last_name="D", department_id=1
            ),
        ],
    )
    output = str(tmp_path / "out")
    queries.remove_employee(spark, folder, output)
    assert tuples(queries.add_employee(spark, output, output, folder), "new_id") == [
        (8,)
    ]


def test_sparse_request_ids_do_not_exhaust_id_space(spark, tmp_path):
    ids = [-(2**63), -5, 2**40, 2**63 - 1]
    folder = write_tables(
        tmp_path, requests=[make_request(i, "create_category", name="A") for i in ids]
    )
    result_df = queries.create_category(spark, folder)
    assert sorted(tuples(result_df, "request_id", "new_id")) == list(
        zip(ids, [1, 2, 3, 4])
    )
