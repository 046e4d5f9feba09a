"""Tests for the meter series, account crosswalk and report pack, using synthetic rows and hand-calculated results."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peakledger.plans import exports
from peakledger.sources.store import DatasetStore, Run
from tests.support import (
    assert_same_table,
    collect_by_key,
    run_sql_definition,
    read,
    values,
    write_tables,
)

EVENTS = [
    {"event_id": 1, "event_date": "2024-07-20", "event_start_time": "14:00"},
    {"event_id": 2, "event_date": "2024-07-18", "event_start_time": "soon"},
    {"event_id": 3, "event_date": "2024-03-10", "event_start_time": "02:00"},
]


def timestamp_at(time_of_day):
    return datetime.fromisoformat(f"2024-07-20 {time_of_day}")


def make_history_row(time, days_before, kwh, meter="M1"):
    return {
        "utility_account_id": "1000000001",
        "meter_id": meter,
        "interval_start_local": time - timedelta(days=days_before),
        "usage_kwh": kwh,
    }


def test_each_interval_uses_first_applicable_estimation_method(spark, tmp_path):
    reads = [
        read(timestamp_at("10:15"), 1.0, data_quality_flag="E"),
        read(timestamp_at("10:30"), 9.0),
        read(timestamp_at("10:30"), -1.0, received_at=datetime(2024, 8, 1)),
        read(timestamp_at("10:45"), float("nan")),
        read(timestamp_at("11:07"), 50.0),
        *[read(timestamp_at("11:15"), 3.0)] * 2,
        read(timestamp_at("14:15"), 0.0),
    ]
    history = [
        *(
            make_history_row(timestamp_at("10:00"), days, kwh)
            for days, kwh in [(1, 1.0), (1, 1.0), (45, 4.0)]
        ),
        *(
            make_history_row(timestamp_at("10:00"), days, 99.0)
            for days in (-1, 0, 2, 46)
        ),
        *(
            make_history_row(timestamp_at("10:00"), 3, kwh)
            for kwh in (-1.0, None, float("inf"), float("nan"))
        ),
        make_history_row(timestamp_at("10:30"), 1, 99.0),
        make_history_row(timestamp_at("13:45"), 1, 99.0, meter="M2"),
        make_history_row(timestamp_at("14:00:30"), 1, 7.0),
    ]
    input_dir = write_tables(
        tmp_path, {"dr_events": EVENTS, "meter_reads": reads, "meter_history": history}
    )
    series = collect_by_key(
        exports.estimate_missing_reads(spark, input_dir),
        "local_ts",
        "usage_kwh",
        "method",
        "defect",
    )
    assert series == {
        **{
            timestamp_at("10:00")
            + timedelta(minutes=15 * slot): (None, "unfilled", "absent")
            for slot in range(24)
        },
        timestamp_at("10:00"): (2.0, "history", "absent"),
        timestamp_at("10:15"): (1.0, "received", None),
        timestamp_at("10:30"): (1.5, "interpolated", "negative"),
        timestamp_at("10:45"): (2.0, "interpolated", "null_usage"),
        timestamp_at("11:00"): (2.5, "interpolated", "absent"),
        timestamp_at("11:15"): (3.0, "received", None),
        timestamp_at("14:00"): (7.0, "history", "absent"),
        timestamp_at("14:15"): (0.0, "received", None),
    }


def test_series_uses_wall_clock_intervals_even_without_valid_read_timestamps(
    spark, tmp_path
):
    series_start = datetime(2024, 3, 9, 22)
    reads = [
        read("late", 1.0, event_id=3),
        *(read(timestamp_at("14:00"), 1.0, event_id=event) for event in (2, 99, None)),
        read(timestamp_at("14:00"), 1.0, meter_id=""),
        read(timestamp_at("14:00"), 1.0, utility_account_id=None),
    ]
    history = [
        make_history_row(series_start, 0, 99.0),
        make_history_row(series_start, 45, 5.0),
    ]
    input_dir = write_tables(
        tmp_path, {"dr_events": EVENTS, "meter_reads": reads, "meter_history": history}
    )
    series_df = exports.estimate_missing_reads(spark, input_dir).orderBy("local_ts")
    unfilled_rows = [
        (3, series_start + timedelta(minutes=15 * slot), None) for slot in range(1, 24)
    ]
    assert values(series_df, "event_id", "local_ts", "usage_kwh") == [
        (3, series_start, 5.0),
        *unfilled_rows,
    ]


def test_estimation_scans_history_once_with_time_range_pushdown(
    spark, sample_dir, capsys, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    exports.estimate_missing_reads(spark, sample_dir).explain()
    [scan] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "meter_history.parquet" in line
    ]
    assert "GreaterThanOrEqual(interval_start_local,20" in scan
    assert "LessThan(interval_start_local,20" in scan


def test_crosswalk_links_account_id_variants_and_overwrites_previous_version(
    spark, untidy_dir, tmp_path
):
    customers = {
        "b": "0042",
        "B": "0042",
        "c": "\t42.0\u00a0",
        "d": ".0",
        "e": None,
        "f": "x1",
    }
    tables = {
        "portal_signups": [
            {"utility_account_id": account} for account in ("42.0", "42", "N/A")
        ],
        "crm_customers": [
            {"customer_id": customer, "utility_account_number": account}
            for customer, account in customers.items()
        ],
        "meter_reads": [
            read(None, 1.0, utility_account_id=account)
            for account in ("0042", "0042", "X1", " ", None)
        ],
        "meter_history": [
            {"utility_account_id": account} for account in ("000", "0.0", "")
        ],
    }
    store_dir = str(tmp_path / "store")
    exports.build_account_crosswalk(spark, untidy_dir, store_dir)
    crosswalk_df = exports.build_account_crosswalk(
        spark, write_tables(tmp_path / "inputs", tables), store_dir
    )
    shared_account_fields = (3, True, True, False, 3, "B")
    zero_account_fields = (2, False, False, True, 0, None)
    assert sorted(values(crosswalk_df)) == [
        ("crm", "\t42.0\u00a0", "42", 1, *shared_account_fields),
        ("crm", "0042", "42", 2, *shared_account_fields),
        ("crm", "x1", "x1", 1, 1, False, False, False, 1, "f"),
        ("history", "0.0", "0", 1, *zero_account_fields),
        ("history", "000", "0", 1, *zero_account_fields),
        ("portal", "42", "42", 1, *shared_account_fields),
        ("reads", "0042", "42", 2, *shared_account_fields),
        ("reads", "X1", "X1", 1, 1, False, True, False, 0, None),
    ]
    assert (
        pq.read_table(
            DatasetStore(spark, store_dir).location("account_crosswalk")
        ).num_rows
        == 8
    )


def test_positions_are_contiguous_across_partitions_with_skewed_sort_key(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 9000, 1, 5).withColumn(
        "event", F.when(F.col("id") % 3 > 0, F.col("id") % 50)
    )
    numbered_df = exports.with_positions(
        df, ["event", F.desc("id")], str(tmp_path / "sorted")
    )
    sorted_ids = sorted(
        range(9000), key=lambda row_id: (row_id % 50 if row_id % 3 else -1, -row_id)
    )
    assert collect_by_key(numbered_df, "position", "id") == dict(
        enumerate(sorted_ids, start=1)
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("sorted/*.parquet")
        )
        < 2000
    )


def test_report_pack_is_complete_sorted_and_replaced_atomically(
    spark, untidy_dir, tmp_path, settings, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    store_dir = tmp_path / "store"
    index = values(
        exports.export_report_pack(spark, untidy_dir, str(store_dir)),
        "report",
        "position",
    )

    def write_then_fail(run, name, rows, original_write=Run.write):
        original_write(run, name, rows)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Run, "write", write_then_fail)
        exports.export_report_pack(
            spark, write_tables(tmp_path / "empty", {}), str(store_dir)
        )

    store = DatasetStore(spark, store_dir)
    assert len(store.stamps) == 8
    for dataset in store.stamps:
        name = dataset.removeprefix("reports/pack/")
        stored_table = pq.read_table(
            sorted(map(str, Path(store.location(dataset)).glob("*.parquet")))
        )
        positions = sorted(position for report, position in index if report == name)
        assert (
            stored_table["position"].to_pylist()
            == positions
            == list(range(1, stored_table.num_rows + 1))
        )
        assert_same_table(
            stored_table.drop_columns("position"), run_sql_definition(untidy_dir, name)
        )

    empty_run_df = exports.export_report_pack(
        spark, write_tables(tmp_path / "empty", {}), str(store_dir), date(2025, 1, 1)
    )
    assert set(values(empty_run_df, "report")) == {"crm_funnel"}
    settlement_table = pq.read_table(
        DatasetStore(spark, store_dir).location(
            "reports/pack/settlement_reconciliation"
        )
    )
    assert (settlement_table.num_rows, settlement_table.column_names[-2:]) == (
        0,
        ["negative_reduction_flag", "position"],
    )


@pytest.mark.parametrize(
    "job", [exports.estimate_missing_reads, exports.build_account_crosswalk]
)
def test_empty_sources_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, {})).count() == 0
