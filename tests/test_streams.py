"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from grantbook import Catalog, read_output
from grantbook.cli import ENTRY_POINTS
from grantbook.jobs.snapshot import compact_snapshot
from grantbook.plans.lineage import new_scratch_path
from grantbook.sources.output import OutputFolder
from grantbook.sources import layouts
from grantbook.streaming import audit, comments, held_pairs, runner
from tests.support.metrics import rows_scanned
from tests.support.tables import (
    SQL,
    to_multiset,
    read_tables,
    run_sql,
    tuples,
    write_table,
    write_tables,
)

SOURCES = {
    "stream_access_counts": "resource_access",
    "stream_access_settings": "requests",
    "stream_grant_requests": "requests",
    "stream_comment_intake": "requests",
    "stream_audit_hourly_activity": "audit_logs",
    "stream_audit_sessions": "audit_logs",
    "stream_quick_revokes": "audit_logs",
}


def make_stream_writer(folder, source):
    """Return a function that writes rows to a new file in the stream's source directory."""
    file_numbers = count()
    source_dir = folder / f"{source}.parquet"
    return lambda rows: write_table(
        source_dir / f"{next(file_numbers)}.parquet", source, rows
    )


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_batch_with_out_of_order_input_and_crashes(
    spark, crowd, tmp_path, monkeypatch, name
):
    tables = read_tables(crowd)
    source = SOURCES[name]
    output = str(tmp_path / "out")
    folder = write_tables(tmp_path / "in", without=[source], **tables)
    write_input = make_stream_writer(tmp_path / "in", source)
    rows = random.Random(5).sample(tables[source], len(tables[source]))
    original_commit = OutputFolder.commit

    def crash_before_commit(self, **changes):
        raise InterruptedError

    def crash_after_commit(self, **changes):
        original_commit(self, **changes)
        raise InterruptedError

    write_input(rows[0::3])
    ENTRY_POINTS[name](spark, folder, output)
    write_input(rows[1::3])
    for failing_commit in (crash_before_commit, crash_after_commit):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(OutputFolder, "commit", failing_commit)
            ENTRY_POINTS[name](spark, folder, output)
    write_input(rows[2::3])
    result = tuples(ENTRY_POINTS[name](spark, folder, output))

    assert result
    assert to_multiset(result) == to_multiset(run_sql(crowd, SQL[name])[1])
    if name == "stream_grant_requests":
        rejected = tuples(read_output(spark, output, "rejected_grants"), "request_id")
        assert len(rejected) == len(set(rejected)) > 0
    if name == "stream_comment_intake":
        saved = Catalog.open(spark, output)
        request_ids = {
            row["request_id"] for row in rows if row["operation"] == "add_comment"
        }
        assert saved["rejected_comments"].count() == len(request_ids) - len(result)
        assert saved["audit_logs"].count() == len(tables["audit_logs"]) + len(result)


@pytest.fixture(scope="module")
def compacted(spark, crowd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("compacted"))
    compact_snapshot(spark, crowd, folder)
    return folder


@pytest.mark.parametrize("name", SOURCES)
def test_snapshot_requires_explicit_stream_source(spark, crowd, compacted, name):
    with pytest.raises(FileNotFoundError, match=SOURCES[name]):
        ENTRY_POINTS[name](spark, compacted)
    actual_df = ENTRY_POINTS[name](spark, compacted, source=crowd)
    assert to_multiset(tuples(actual_df)) == to_multiset(run_sql(crowd, SQL[name])[1])


def test_micro_batches_clean_up_scratch_files_and_compact_parts(
    spark, crowd, tmp_path, configure, monkeypatch
):
    configure({runner.FILES_PER_BATCH_CONF: "1"})
    monkeypatch.setattr(comments, "FAN_IN", 2)
    monkeypatch.setattr(layouts, "ROWS_PER_FOLDER", 1)
    write_input = make_stream_writer(tmp_path, "requests")
    output = str(tmp_path / "out")
    for i in range(6):
        write_input(read_tables(crowd)["requests"][i::6])
    scratch_dir = Path(new_scratch_path(spark, "step").removeprefix("file:")).parent
    paths_before = set(scratch_dir.glob("step-*"))
    actual_df = comments.stream_comment_intake(
        spark, crowd, output, source=str(tmp_path)
    )

    assert set(scratch_dir.glob("step-*")) == paths_before
    assert to_multiset(tuples(actual_df)) == to_multiset(
        run_sql(crowd, SQL["stream_comment_intake"])[1]
    )
    for parts in Catalog.open(spark, output).stored.parts.values():
        assert sum(output in part for part in parts) in (0, 2)


def test_grant_pair_index_prunes_scan_by_batch_keys(spark, tmp_path):
    grants_df = spark.range(3_000_000).selectExpr(
        "id AS access_id",
        "IF(id % 3 = 0, 1, id) AS resource_id",
        "id AS employee_id",
        *(
            f"NULL AS {name}"
            for name in ("granted_by", "granted_at", "is_manager_granted")
        ),
    )
    for _ in range(2):
        pair_index = held_pairs.GrantPairIndex(
            Catalog.of(spark, resource_access=grants_df), str(tmp_path)
        )
    keys_df = spark.range(30).selectExpr(
        "1L AS resource_id", "id * 1001 AS employee_id"
    )
    pruned_df = pair_index.catalog_for(keys_df)["resource_access"]
    assert keys_df.join(pruned_df, keys_df.columns).count() == 10
    assert 0 < rows_scanned(pruned_df.selectExpr("max(employee_id)")) < 0.15 * 3_000_000
    assert len(list(tmp_path.glob("held_pairs/data-*"))) == 1


def test_probed_table_prunes_scan_by_lookup_keys(
    spark, tmp_path, configure, monkeypatch
):
    configure({runner.FILES_PER_BATCH_CONF: "1"})
    monkeypatch.setattr(layouts, "ROWS_PER_FOLDER", 100)
    ddl = "department_id bigint, name string"
    table = runner.StreamTable(
        "names", ddl, key=("department_id",), fan_in=2, probed=True
    )
    write_input = make_stream_writer(tmp_path, "departments")
    output = str(tmp_path / "out")
    for name, ids in (
        ("old", range(3000)),
        ("few", range(5)),
        ("new", range(0, 4000, 2)),
    ):
        write_input([(i, name) for i in ids])
        stream_df = runner.read_stream(spark, str(tmp_path), "departments")
        state = runner.maintain_tables(
            stream_df, output, lambda batch_df, _: {table: batch_df}, job="names"
        )

    keys_df = spark.sql("SELECT explode(array(1L, 2, 7, 9999, NULL)) AS department_id")
    assert sorted(tuples(table.rows_for(state, keys_df))) == [
        (1, "few"),
        (2, "new"),
        (7, "old"),
    ]
    assert 0 < rows_scanned(table.rows_for(state, keys_df)) < 1200
    assert table.rows_for(state, keys_df.limit(0)).isEmpty()
    assert table.read(state).count() == 3500


def test_late_requests_replace_grants_in_hash_partitions(
    spark, crowd, tmp_path, monkeypatch
):
    monkeypatch.setattr(layouts, "ROWS_PER_FOLDER", 1)
    write_input = make_stream_writer(tmp_path, "requests")
    output = str(tmp_path / "out")
    requests = read_tables(crowd)["requests"]
    for batch in (requests[len(requests) // 4 :], requests[: len(requests) // 3]):
        write_input(batch)
        actual_df = ENTRY_POINTS["stream_grant_requests"](
            spark, crowd, output, source=str(tmp_path)
        )
    assert list(Path(output).glob("data-*/new_grants/hash_folder=*"))
    assert to_multiset(tuples(actual_df)) == to_multiset(
        run_sql(crowd, SQL["stream_grant_requests"])[1]
    )


def test_late_audit_entry_merges_two_sessions(spark, tmp_path):
    start = datetime(2024, 6, 1, 9)
    output = str(tmp_path / "out")
    write_input = make_stream_writer(tmp_path, "audit_logs")

    def make_entry(log_id, **offset):
        return log_id, "grant", "access", 1, 7, start + timedelta(**offset)

    def compute_session_sizes():
        sessions_df = audit.stream_audit_sessions(spark, str(tmp_path), output)
        return [
            size for (size,) in tuples(sessions_df.orderBy("session_start"), "entries")
        ]

    write_input(
        [
            make_entry(1),
            make_entry(2, minutes=60),
            make_entry(3, minutes=90, microseconds=1),
        ]
    )
    assert compute_session_sizes() == [1, 1, 1]
    write_input([make_entry(4, minutes=30)])
    assert compute_session_sizes() == [3, 1]


def test_parts_are_compacted_across_micro_batches(spark, tmp_path, configure):
    configure({runner.FILES_PER_BATCH_CONF: "1"})
    ddl = "name string, count bigint"
    current = runner.StreamTable("current", ddl, key=("name",), fan_in=2)
    history = runner.StreamTable("history", ddl, fan_in=2)
    write_input = make_stream_writer(tmp_path, "departments")
    for i in range(5):
        write_input([(2 * i, "Common"), (2 * i + 1, f"Only {i}")])

    def process_batch(batch_df, _):
        with_delete_flag_df = batch_df.selectExpr(
            "*", f"name = 'Only 0' AS {runner.DELETED_COLUMN}"
        )
        return {current: with_delete_flag_df, history: batch_df}

    counts_df = (
        runner.read_stream(spark, str(tmp_path), "departments").groupBy("name").count()
    )
    initial_df = spark.sql("VALUES ('Only 0', 0L), ('Idle', 0L) AS t(name, count)")
    state = runner.maintain_tables(
        counts_df, None, process_batch, job="sizes", initial={current: initial_df}
    )

    assert state.notes["batch"] == 4
    assert {name: len(parts) for name, parts in state.parts.items()} == {
        "current": 3,
        "history": 2,
    }
    assert history.read(state).count() == 10
    assert sorted(tuples(current.read(state))) == [
        ("Common", 5),
        ("Idle", 0),
        *((f"Only {i}", 1) for i in range(1, 5)),
    ]
