"""Tests that expensive steps limit their shuffle volume and do not cache data."""

import shutil
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peakledger.operators import baseline, crm, linking, profiles, reads, sieve
from peakledger.operators.cohorts import Cohort, CohortTables, propagate_cohort
from peakledger.plans import dashboard, refresh
from peakledger.sources.scratch import materialize
from peakledger.sources.store import DatasetStore
from peakledger.streaming import upserts
from tests.support import (
    assert_same_table,
    run_sql_definition,
    sum_plan_metric,
    raw,
    read,
    values,
    write_tables,
)

NOON = datetime(2024, 7, 20, 12)
AFTERNOON_SLOTS = [NOON + timedelta(minutes=15 * slot) for slot in range(24)]


@pytest.fixture(autouse=True)
def without_help_from_spark(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture
def without_caching(spark, monkeypatch):
    def fail_on_persist(*_):
        raise AssertionError("A cached partition grows with its source file")

    monkeypatch.setattr(type(spark.range(0)), "persist", fail_on_persist)


def count_shuffled_rows(df):
    df.collect()
    return sum_plan_metric(df, "shuffleRecordsWritten")


def make_event_reads(num_accounts):
    return [
        read(
            timestamp,
            1.0,
            utility_account_id=str(account),
            is_event_window=int(timestamp.hour >= 16),
        )
        for account in range(num_accounts)
        for timestamp in AFTERNOON_SLOTS
    ]


def test_clean_reads_shuffles_non_skewed_accounts_once(spark):
    rows = make_event_reads(100) * 2
    assert count_shuffled_rows(
        reads.clean_reads(raw(spark, "meter_reads", rows))
    ) == len(rows)


def test_skewed_and_non_skewed_accounts_are_cleaned_identically(spark, tmp_path):
    def make_dirty_reads(account):
        variants = [
            {},
            {"meter_id": "M0"},
            {"meter_id": None},
            {"event_id": None},
            {"source_file": "earlier.csv"},
        ]
        return [
            read(timestamp, kwh, utility_account_id=account, **overrides)
            for i, overrides in enumerate(variants)
            for timestamp, kwh in (
                (None, None),
                (NOON, 0.0),
                (NOON, -0.0),
                (NOON, i + 1.0),
            )
        ]

    rows = (
        make_event_reads(100)
        + make_dirty_reads("1")
        + make_dirty_reads(None)
        + make_dirty_reads("landlord") * 100
    )
    input_dir = write_tables(tmp_path, {"meter_reads": rows})
    assert_same_table(
        refresh.clean_meter_reads(spark, input_dir).toArrow(),
        run_sql_definition(input_dir, "clean_meter_reads"),
    )


def test_rows_outside_cohort_are_not_shuffled(spark):
    key_exprs = (
        "string(id) AS utility_account_id",
        "string(id) AS device_id",
        "string(id) AS device_serial",
    )
    other_exprs = (
        "'M' AS meter_id",
        "id AS event_id",
        "id AS local_ts",
        "NULL AS enrolled_date",
    )
    signups, df = (
        spark.range(num_rows).selectExpr(*key_exprs, *other_exprs)
        for num_rows in (100, 5_000)
    )
    cohort_tables = propagate_cohort(
        CohortTables(signups, df, df, df, df, df, df), Cohort()
    )
    for table in (cohort_tables.reads, cohort_tables.telemetry):
        assert count_shuffled_rows(table) < 500
        assert sorted(row.event_id for row in table.collect()) == list(range(100))


def test_each_device_week_is_stored_in_one_file(
    spark, sample_dir, tmp_path, without_caching
):
    telemetry_df = refresh.clean_device_telemetry(spark, sample_dir, str(tmp_path))
    device_week_files = (
        telemetry_df.select(
            "device_id", F.trunc("runtime_date", "week"), F.input_file_name()
        )
        .distinct()
        .collect()
    )
    assert len({file for _, _, file in device_week_files}) > 1
    assert set(
        Counter((device, week) for device, week, _ in device_week_files).values()
    ) == {1}


@pytest.mark.parametrize(
    "job", [upserts.upsert_device_runtime, upserts.upsert_resubmitted_reads]
)
def test_backlog_is_upserted_without_caching(
    spark, untidy_dir, tmp_path, without_caching, job
):
    assert_same_table(
        job(spark, untidy_dir, str(tmp_path)).toArrow(),
        run_sql_definition(untidy_dir, job.__name__),
    )


def test_daily_profiles_preaggregate_history_before_shuffle(spark):
    meter = dict(utility_account_id="1", meter_id="M1")
    rows = [
        dict(**meter, interval_start_local=timestamp, usage_kwh=kwh)
        for timestamp in AFTERNOON_SLOTS
        for kwh in (1.0, 2.0)
    ]
    daily_profiles = profiles.build_daily_profiles(
        profiles.filter_valid_history(raw(spark, "meter_history", rows).coalesce(2))
    )
    assert count_shuffled_rows(daily_profiles) <= 3
    assert [list(profile.kwh.values()) for profile in daily_profiles.collect()] == [
        [[1.5] * 24]
    ]


def test_event_slots_shuffle_reads_once_and_preaggregate_hot_meters(spark):
    def build_slots(rows):
        return baseline.build_event_slots(
            reads.parse_and_flag_reads(raw(spark, "meter_reads", rows))
        )

    rows = make_event_reads(100)
    assert count_shuffled_rows(build_slots(rows)) == len(rows)

    hot_meter_reads = [
        read(NOON, kwh, meter_id="UNKNOWN", is_event_window=1)
        for kwh in (1.0, 2.0, None) * 1_000
    ]
    slots_with_hot_meter = build_slots(rows + hot_meter_reads)
    assert count_shuffled_rows(slots_with_hot_meter) < len(rows) + 100
    assert [
        row.actual_kwh
        for row in slots_with_hot_meter.collect()
        if row.meter_id == "UNKNOWN"
    ] == [1.5]


def test_rows_inside_cohort_are_not_shuffled(spark):
    key_exprs = [
        f"string(id % 100) AS {key}"
        for key in ("utility_account_id", "device_id", "device_serial")
    ]
    other_exprs = (
        "'M' AS meter_id",
        "id AS event_id",
        "id AS local_ts",
        "NULL AS enrolled_date",
    )
    signups, df = (
        spark.range(num_rows).selectExpr(*key_exprs, *other_exprs)
        for num_rows in (50, 5_000)
    )
    cohort_tables = propagate_cohort(
        CohortTables(signups, df, df, df, df, df, df), Cohort()
    )
    for table in (
        cohort_tables.reads,
        cohort_tables.telemetry,
        cohort_tables.performance,
    ):
        assert count_shuffled_rows(table) == 0
        assert sorted(values(table, "event_id")) == [
            i for i in range(5_000) if i % 100 < 50
        ]


@pytest.mark.parametrize("broadcast_up_to", [1_000, 299, 0])
def test_semi_join_drops_prefilter_false_positives(spark, broadcast_up_to):
    df = spark.range(30_000).withColumn("key", F.nullif(F.col("id") % 15_000, F.lit(1)))
    keys_df = spark.createDataFrame(
        [(None,), *((key,) for key in range(0, 15_000, 50))], "key long"
    )
    assert (
        sieve.prefilter_by_keys(df, keys_df, ["key"], 301, exact_up_to=0).count() > 602
    )
    matched_df = sieve.semi_join_on_keys(df, keys_df, ["id"], broadcast_up_to)
    assert sorted(values(matched_df, "id")) == list(range(0, 30_000, 50))


def test_lookback_history_join_stays_within_shuffle_byte_budget(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    slots = spark.range(0, 4_000 * 16, 1, 1).selectExpr(
        "string(id DIV 16) AS utility_account_id",
        "'M' AS meter_id",
        "id DIV 16 % 50 AS event_id",
        "date_add(DATE '2024-06-01', int(id DIV 16 % 50)) AS event_date",
        "if(id % 16 < 8, 'morning', 'event') AS phase",
        "printf('%02d:%02d', 6 + id DIV 16 % 10 + id % 16 DIV 4, id % 4 * 15) AS slot",
        "pmod(hash(id), 900) / 1000 AS actual_kwh",
    )
    joined_df = baseline.join_lookback_history(
        slots, raw(spark, "meter_history", []), raw(spark, "dr_events", [])
    )
    assert {len(row.slots) for row in joined_df.collect()} == {16}
    assert sum_plan_metric(joined_df, "shuffleBytesWritten") < 4_000 * 170


def test_publish_dashboard_cleans_up_scratch_key_tables(
    spark, sample_dir, sample_store, tmp_path, shared_dir
):
    store_dir = shutil.copytree(sample_store, tmp_path / "store")
    assert dashboard.publish_dashboard(spark, sample_dir, str(store_dir)).count() == 14
    assert not list(shared_dir.iterdir())


def test_event_master_does_not_shuffle_customers_without_reads(spark):
    signups = [(str(i), str(i), 1) for i in range(2_000)] + [
        ("0", "without reads", 2),
        ("1999", "1", 2),
    ]
    signup_columns = ["customer_id", linking.LINK_ACCOUNT, "signup_date"]
    placeholder_columns = {
        name: F.lit("") for name in linking.MASTER_COLUMNS if name not in signup_columns
    }
    master = spark.createDataFrame(signups, signup_columns).withColumns(
        placeholder_columns
    )
    result = linking.event_master(
        master, raw(spark, "meter_reads", make_event_reads(3))
    )
    assert count_shuffled_rows(result) < 50
    assert sorted(values(result, "customer_id", "interval_rows")) == [
        ("1", 24),
        ("1999", 24),
        ("2", 24),
    ]


def test_partitioning_by_event_shuffles_one_extra_row_per_meter(spark, settings):
    settings({"spark.sql.adaptive.enabled": "true"})
    rows = make_event_reads(100)
    partitioned_df = reads.clean_reads(raw(spark, "meter_reads", rows), by_event=True)
    assert count_shuffled_rows(partitioned_df) == len(rows) + 100
    assert (
        len(
            {
                row.task
                for row in partitioned_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
            }
        )
        == 1
    )
    assert_same_table(
        partitioned_df.toArrow(),
        reads.clean_reads(raw(spark, "meter_reads", rows)).toArrow(),
    )


def test_duplicate_customers_are_flagged_without_shuffling_customer_rows(spark):
    emails = [
        None,
        None,
        "home@example.test",
        *(f"{n}@example.test" for n in range(500)),
        "home@example.test",
    ]
    rows = [dict(customer_id=str(i), email=email) for i, email in enumerate(emails)]
    cleaned = crm.clean_customers(raw(spark, "crm_customers", rows))
    assert count_shuffled_rows(cleaned) == 0
    flag_counts = Counter(values(cleaned, "duplicate_customer_flag"))
    assert flag_counts == {False: 502, True: 2}
    assert sorted(values(cleaned.filter("duplicate_customer_flag"), "customer_id")) == [
        "2",
        "503",
    ]


def test_datasets_and_scratch_tables_are_compressed_with_zstd(spark, tmp_path):
    for table in (
        DatasetStore(spark, tmp_path).write("ids", spark.range(9)),
        materialize(spark.range(9), "ids"),
    ):
        [file, *_] = values(table.select(F.input_file_name()))
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
