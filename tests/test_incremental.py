"""Streams and merges match a single batch run, regardless of batching, arrival order and failures."""

import json
import os
import random
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from peakledger.sources import versioned
from peakledger.sources.raw import RawSources
from peakledger.sources.store import DatasetStore
from peakledger.sources.versioned import AppendTable, MergeTable
from peakledger.streaming import ledgers, streams, upserts
from peakledger.streaming.statements import STATEMENT_SCHEMA
from tests.support import (
    build_arrow_table,
    assert_same_table,
    collect_by_key,
    run_sql_definition,
    raw,
    read,
    writer_without_success_marker,
    values,
    write_tables,
)
from tests.untidy import generate_dirty_tables

TABLES = generate_dirty_tables(seed=1)
STREAMS = [
    (streams.stream_meter_ingest, "meter_reads"),
    (streams.stream_event_load, "meter_reads"),
    (streams.stream_read_completeness, "meter_reads"),
    (streams.stream_device_state, "device_payloads"),
]


def split_into_random_thirds(name):
    rows = random.Random(0).sample(TABLES[name], len(TABLES[name]))
    return [rows[offset::3] for offset in range(3)]


@pytest.fixture
def stop_after(monkeypatch):
    """Return a function that injects a single failure right after the given number of further commits."""
    failure_schedule = []
    original_commit = MergeTable.commit

    def commit_then_fail(table, rows, version=None, replacing=()):
        original_commit(table, rows, version, replacing)
        if failure_schedule and failure_schedule.pop():
            raise RuntimeError("stopped")

    for table_cls in (MergeTable, AppendTable):
        monkeypatch.setattr(table_cls, "commit", commit_then_fail)
    return lambda commits: failure_schedule.extend([True] + [False] * (commits - 1))


@pytest.mark.parametrize(("job", "source"), STREAMS)
def test_stream_resumes_after_failures(
    spark, untidy_dir, tmp_path, stop_after, job, source
):
    input_dir = tmp_path / "inputs"
    store_dir = str(tmp_path / "store")
    (input_dir / f"{source}.parquet").mkdir(parents=True)
    # The second batch fails between its two table commits, and the third after both but before Spark's checkpoint.
    for batch_id, rows in enumerate(split_into_random_thirds(source)):
        pq.write_table(
            build_arrow_table(source, rows),
            input_dir / f"{source}.parquet" / f"{batch_id}.parquet",
        )
        if batch_id:
            stop_after(commits=batch_id)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job(spark, str(input_dir), store_dir)
        result_df = job(spark, str(input_dir), store_dir)

    # Which duplicate read the ingest keeps depends on arrival order.
    columns = (
        [*ledgers.IngestedReads.KEY, "is_error"]
        if job is streams.stream_meter_ingest
        else result_df.columns
    )
    assert_same_table(
        result_df.select(*columns).toArrow(),
        run_sql_definition(untidy_dir, job.__name__).select(columns),
    )


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    def land_file(name, rows):
        pq.write_table(build_arrow_table("meter_reads", rows), tmp_path / name)
        (tmp_path / "meter_reads.parquet" / name).hardlink_to(tmp_path / name)

    (tmp_path / "meter_reads.parquet").mkdir()
    ledger = ledgers.EventLoad(DatasetStore(spark, str(tmp_path / "store")))
    stream_df = RawSources(spark, tmp_path).stream(
        "meter_reads", streams.MAX_BATCH_BYTES
    )
    query = streams.start_ledger_stream(
        stream_df, ledger, str(tmp_path / "checkpoint"), every="100 milliseconds"
    )
    try:
        land_file("first", [read("2024-07-20 14:00:00", 1.0)])
        query.processAllAvailable()
        assert values(ledger.read(), "read_count", "total_kwh") == [(1, 1.0)]
        land_file(
            "second",
            [read("2024-07-20 14:00:00", 1.0), read("2024-07-20 14:14:59", 2.0)],
        )
        query.processAllAvailable()
        assert values(ledger.read(), "read_count", "total_kwh", "avg_kw") == [
            (2, 3.0, 6.0)
        ]
    finally:
        query.stop()


@pytest.mark.parametrize("kind", [ledgers.IngestedReads, ledgers.LatestReads])
def test_invalid_reads_are_quarantined_with_reason(spark, tmp_path, kind):
    noon = datetime(2024, 7, 20, 12)
    rows = [
        read(noon, 0.0),
        read(noon, 1.0, utility_account_id=""),
        read(noon, 2.0, meter_id=None),
        read(noon, 3.0, event_id=None),
        read("no clock", 4.0),
    ]
    ledger = kind(DatasetStore(spark, str(tmp_path)))
    for _ in range(2):
        ledger.apply(raw(spark, "meter_reads", rows), 0)
    assert values(ledger.read(), "usage_kwh") == [0.0]
    reasons = values(ledger.quarantine.read().orderBy("usage_kwh"), "reason")
    assert reasons == [
        "missing_account",
        "missing_meter",
        "missing_event",
        "unreadable_time",
    ]


def test_malformed_responses_are_quarantined_with_raw_body(spark, tmp_path):
    bodies = ['{"devices": []}', '{"devices": [', None]
    ledger = ledgers.DeviceState(DatasetStore(spark, str(tmp_path)))
    ledger.apply(
        raw(
            spark,
            "device_payloads",
            [dict(response_id=n, body=body) for n, body in enumerate(bodies)],
        ),
        0,
    )
    assert collect_by_key(ledger.quarantine.read(), "response_id", "body") == {
        1: bodies[1],
        2: None,
    }
    assert ledger.read().isEmpty()


@pytest.mark.parametrize(
    ("kind", "source", "name"),
    [
        (ledgers.LatestReads, "meter_reads", "upsert_resubmitted_reads"),
        (ledgers.DeviceRuntime, "device_payloads", "upsert_device_runtime"),
    ],
)
def test_upserts_are_order_independent_and_idempotent(
    spark, untidy_dir, tmp_path, kind, source, name
):
    ledger = kind(DatasetStore(spark, str(tmp_path)))
    first, second, third = split_into_random_thirds(source)
    for rows in (first, second, [], third, first):
        ledger.apply(raw(spark, source, rows))
    assert_same_table(ledger.read().toArrow(), run_sql_definition(untidy_dir, name))


def test_remerging_grid_cache_preserves_revisions(
    spark, untidy_dir, tmp_path, stop_after
):
    upserts.merge_grid_payloads(spark, untidy_dir, str(tmp_path))
    stop_after(commits=1)
    with pytest.raises(RuntimeError, match="stopped"):
        upserts.merge_grid_payloads(spark, untidy_dir, str(tmp_path))
    stored_df = ledgers.GridDemand(DatasetStore(spark, str(tmp_path))).read()
    assert_same_table(
        stored_df.toArrow(), run_sql_definition(untidy_dir, "merge_grid_payloads")
    )


@pytest.mark.parametrize("commits", [1, 3, 4, 5, 6, 7, 8])
def test_adjustments_are_issued_exactly_once(
    spark, untidy_dir, tmp_path, stop_after, commits
):
    stop_after(commits)
    with pytest.raises(RuntimeError, match="stopped"):
        upserts.resettle_late_files(spark, untidy_dir, str(tmp_path))
    adjustments_df = upserts.resettle_late_files(spark, untidy_dir, str(tmp_path))
    assert_same_table(
        adjustments_df.toArrow(), run_sql_definition(untidy_dir, "resettle_late_files")
    )
    statement_df = MergeTable(
        spark, str(tmp_path / "statement"), STATEMENT_SCHEMA
    ).read()
    assert_same_table(
        statement_df.toArrow(),
        run_sql_definition(untidy_dir, "settlement_reconciliation"),
    )


def test_merge_rewrites_only_affected_partitions_and_ignores_uncommitted_versions(
    spark, tmp_path
):
    table = MergeTable(spark, str(tmp_path), "id bigint", F.col("id") % 3)
    table.merge(spark.range(6), lambda df: df.distinct())
    uncommitted_df = spark.range(100, 103).withColumn("part", F.col("id") % 3)
    writer_without_success_marker(uncommitted_df).partitionBy("part").parquet(
        str(tmp_path / "version=1")
    )
    assert sorted(values(table.read())) == [0, 1, 2, 3, 4, 5]

    assert table.merge(spark.range(4, 8, 3), lambda df: df.distinct()) == {1}
    assert sorted(values(table.read())) == [0, 1, 2, 3, 4, 5, 7]
    assert [path.name for path in (tmp_path / "version=1").glob("part=*")] == ["part=1"]
    assert [path.split("/")[-2:] for path in table.superseded()] == [
        ["version=0", "part=1"]
    ]


def test_merge_can_empty_unpartitioned_table(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "id bigint")
    table.commit(spark.range(3))
    table.merge(spark.range(1), lambda df: df.limit(0))
    assert table.read().isEmpty()


def test_stream_can_update_table_created_by_batch_merge(spark, tmp_path):
    ledger = ledgers.LatestReads(DatasetStore(spark, str(tmp_path / "store")))
    ledger.apply(raw(spark, "meter_reads", [read("2024-07-20 14:00:00", 1.0)]))
    input_dir = write_tables(
        tmp_path / "inputs", {"meter_reads": [read("2024-07-20 14:15:00", 2.0)]}
    )
    stream_df = RawSources(spark, input_dir).stream(
        "meter_reads", streams.MAX_BATCH_BYTES
    )
    streams.start_ledger_stream(
        stream_df, ledger, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert sorted(values(ledger.read(), "usage_kwh")) == [1.0, 2.0]


def test_batches_contain_every_row_exactly_once(spark):
    rows = [
        read(None, float(day), received_at=datetime(2024, 7, day))
        for day in range(1, 8)
    ]
    batches = upserts.split_into_batches(raw(spark, "meter_reads", rows), "received_at")
    assert [values(batch_df, "usage_kwh") for batch_df in batches] == [
        [1, 2],
        [3, 4],
        [5, 6, 7],
    ]


def write_source_file(input_dir, source, name, rows):
    (input_dir / f"{source}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(source, rows),
        input_dir / f"{source}.parquet" / f"{name}.parquet",
    )


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


@pytest.mark.parametrize(("job", "source"), STREAMS)
def test_stream_rejects_mismatched_tables_and_checkpoint(spark, tmp_path, job, source):
    input_dir = tmp_path / "inputs"
    store_dir = tmp_path / "store"
    first, second, _ = split_into_random_thirds(source)
    write_source_file(input_dir, source, "first", first)
    job(spark, str(input_dir), str(store_dir))
    write_source_file(input_dir, source, "second", second)

    shutil.copytree(
        store_dir, tmp_path / "tables", ignore=shutil.ignore_patterns("checkpoints")
    )
    shutil.copytree(store_dir / "checkpoints", tmp_path / "progress" / "checkpoints")
    for partial_store in ("tables", "tables", "progress"):
        with pytest.raises(
            StreamingQueryException, match="not built from this stream's checkpoint"
        ):
            job(spark, str(input_dir), str(tmp_path / partial_store))


@pytest.mark.parametrize(
    ("job", "kind", "source"),
    [
        (upserts.upsert_resubmitted_reads, ledgers.LatestReads, "meter_reads"),
        (upserts.upsert_device_runtime, ledgers.DeviceRuntime, "device_payloads"),
    ],
)
def test_upsert_processes_only_new_and_modified_files(
    spark, untidy_dir, tmp_path, monkeypatch, job, kind, source
):
    input_dir = tmp_path / "inputs"
    store_dir = tmp_path / "store"
    first, second, third = split_into_random_thirds(source)
    write_source_file(input_dir, source, "kept", first)
    write_source_file(input_dir, source, "replaced", second[:1])
    job(spark, str(input_dir), str(store_dir))
    mtimes_before = get_file_mtimes(store_dir)
    job(spark, str(input_dir), str(store_dir))
    assert get_file_mtimes(store_dir) == mtimes_before

    row_counts, original_apply = [], kind.apply
    monkeypatch.setattr(
        kind,
        "apply",
        lambda ledger, rows: (
            row_counts.append(rows.count()),
            original_apply(ledger, rows),
        ),
    )
    write_source_file(input_dir, source, "replaced", second)
    write_source_file(input_dir, source, "new", third)
    assert_same_table(
        job(spark, str(input_dir), str(store_dir)).toArrow(),
        run_sql_definition(untidy_dir, job.__name__),
    )
    assert sum(row_counts) == len(second) + len(third)


def test_processed_file_is_not_reread(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    store_dir = str(tmp_path / "store")
    write_source_file(
        input_dir, "meter_reads", "first", [read("2024-07-20 14:00:00", 1.0)]
    )
    upserts.upsert_resubmitted_reads(spark, str(input_dir), store_dir)

    # Corrupt the file so that rereading it would fail, preserving its size and mtime.
    first_path = input_dir / "meter_reads.parquet" / "first.parquet"
    original_stat = first_path.stat()
    first_path.write_bytes(bytes(original_stat.st_size))
    os.utime(first_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_source_file(
        input_dir, "meter_reads", "second", [read("2024-07-20 14:15:00", 2.0)]
    )
    assert sorted(
        values(
            upserts.upsert_resubmitted_reads(spark, str(input_dir), store_dir),
            "usage_kwh",
        )
    ) == [1.0, 2.0]


def test_late_file_rewrites_only_events_with_changed_statement_lines(spark, tmp_path):
    def make_event_reads(event_id, day, event_kwh, **overrides):
        pre_event_read = read(
            f"2024-07-{day} 13:45:00", 1.0, event_id=event_id, **overrides
        )
        return [
            pre_event_read,
            read(
                f"2024-07-{day} 14:00:00",
                event_kwh,
                event_id=event_id,
                is_event_window=1,
                **overrides,
            ),
        ]

    late_fields = dict(
        source_file="interval_event_40_r1.csv", received_at=datetime(2024, 9, 1)
    )
    tables = {
        "crm_customers": [dict(customer_id="C", utility_account_number="1000000001")],
        "crm_enrollments": [dict(enrollment_id=1, customer_id="C", program_id=1)],
        "crm_programs": [dict(program_id=1, capacity_rate_per_kw=10.0)],
        "dr_events": [dict(event_id=event_id, program_id=1) for event_id in (1, 40)],
        "meter_reads": [
            *make_event_reads(1, 10, 0.5),
            *make_event_reads(40, 20, 0.5),
            *make_event_reads(40, 20, 0.0, **late_fields),
        ],
    }
    input_dir = write_tables(tmp_path / "inputs", tables)
    store_dir = tmp_path / "store"
    adjustments_df = upserts.resettle_late_files(spark, input_dir, str(store_dir))
    assert values(
        adjustments_df, "event_id", "previous_revenue_usd", "adjustment_usd"
    ) == [(40, 20.0, 10.0)]
    assert [
        path.name for path in (store_dir / "statement" / "version=1").glob("part=*")
    ] == ["part=10"]

    mtimes_before = get_file_mtimes(store_dir)
    upserts.resettle_late_files(spark, input_dir, str(store_dir))
    assert get_file_mtimes(store_dir) == mtimes_before


def test_resettlement_reads_only_affected_dates_and_restates_same_day_events(
    spark, tmp_path
):
    def make_event_reads(event_id, day, pre_event_kwh, event_kwh):
        common_fields = dict(
            event_id=event_id, source_file=f"interval_event_{event_id}.csv"
        )
        pre_event_read = read(f"2024-07-{day} 13:45:00", pre_event_kwh, **common_fields)
        return [
            pre_event_read,
            read(
                f"2024-07-{day} 14:00:00", event_kwh, is_event_window=1, **common_fields
            ),
        ]

    input_dir = tmp_path / "inputs"
    store_dir = str(tmp_path / "store")
    tables = {
        "crm_customers": [dict(customer_id="C", utility_account_number="1000000001")],
        "crm_enrollments": [dict(enrollment_id=1, customer_id="C", program_id=1)],
        "crm_programs": [dict(program_id=1, capacity_rate_per_kw=10.0)],
        "dr_events": [
            dict(event_id=event_id, program_id=1) for event_id in (1, 2, 3, 4)
        ],
    }
    for name, rows in tables.items():
        write_source_file(input_dir, name, "all", rows)
    write_source_file(
        input_dir, "meter_reads", "other_day", make_event_reads(1, 10, 1.0, 0.5)
    )
    write_source_file(
        input_dir, "meter_reads", "same_day", make_event_reads(3, 20, 1.0, 0.5)
    )
    late_fields = dict(received_at=datetime(2024, 9, 1))
    write_source_file(
        input_dir,
        "meter_reads",
        "first_late",
        [row | late_fields for row in make_event_reads(4, 25, 1.0, 0.75)],
    )
    upserts.resettle_late_files(spark, str(input_dir), store_dir)

    # Corrupt these files so that rereading them would fail, preserving their size and mtime.
    for name in ("other_day", "first_late"):
        path = input_dir / "meter_reads.parquet" / f"{name}.parquet"
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    # This file's 14:00 read duplicates the only read in event 3's window and replaces it during deduplication.
    write_source_file(
        input_dir,
        "meter_reads",
        "second_late",
        [row | late_fields for row in make_event_reads(2, 20, 2.0, 0.5)],
    )
    adjustments_df = upserts.resettle_late_files(spark, str(input_dir), store_dir)
    changes = sorted(
        values(adjustments_df, "event_id", "change_type", "adjustment_usd")
    )
    assert changes == [(2, "added", 60.0), (3, "removed", -20.0), (4, "added", 10.0)]
    statement_df = MergeTable(spark, f"{store_dir}/statement", STATEMENT_SCHEMA).read()
    assert sorted(values(statement_df, "event_id", "revenue_usd")) == [
        (1, 20.0),
        (2, 60.0),
        (4, 10.0),
    ]


def test_device_state_writes_only_devices_in_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledgers, "STATE_FOLD_BATCHES", 2)
    ledger = ledgers.DeviceState(DatasetStore(spark, str(tmp_path)))
    for batch_id, devices in enumerate(["ABC", "A", "B"]):
        body = json.dumps({"devices": [{"device_id": device} for device in devices]})
        ledger.apply(
            raw(spark, "device_payloads", [dict(response_id=batch_id, body=body)]),
            batch_id,
        )
    assert values(ledger.states.written_by(1), "device_id") == ["A"]
    assert sorted(values(ledger.states.read(), "device_id", "documents")) == [
        ("A", 2),
        ("B", 2),
        ("C", 1),
    ]


def test_commit_lists_only_new_version_and_tolerates_truncated_manifest(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.commit(spark.range(1))
    (tmp_path / "_manifest-0.json").write_text('{"commits": 2, "next_')

    listed_globs = []
    original_matching = versioned.matching
    monkeypatch.setattr(
        versioned,
        "matching",
        lambda spark, glob: listed_globs.append(glob) or original_matching(spark, glob),
    )
    table.commit(spark.range(1, 2))
    assert sorted(values(table.read())) == [0, 1]
    assert listed_globs == [f"{tmp_path}/version=1/part=*"]


def test_compaction_bounds_input_file_count(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", F.col("id") % 2)
    file_counts = []
    for version in range(17):
        for _ in range(1 + (version == 5)):
            table.append_new(
                spark.range(2 * version + 2, numPartitions=1),
                ["id"],
                lambda df: df,
                version,
            )
        file_counts.append(len(table.read().inputFiles()))
    assert max(file_counts) == file_counts[4]
    assert sorted(values(table.read())) == list(range(34))
    assert sorted(values(table.written_by(5))) == [10, 11]
    assert len(table.superseded()) == 2 * (16 + 2)
