"""Tests for the physical plan properties that the jobs rely on at scale."""

import inspect
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from peakledger.jobs import JOBS, REPORT_MODULES
from peakledger.operators import linking
from peakledger.operators.keyed import (
    NUM_SALT_BUCKETS,
    first_per_key,
    last_per_key,
    skew_join,
    with_group_totals,
)
from peakledger.operators.reads import clean_reads
from peakledger.plans import baselines, devices, exports, quality
from peakledger.plans.tables import Tables
from peakledger.sources.raw import RawSources
from tests.support import assert_same_table, collect_by_key, values, write_tables

REPORTS = [
    name for name, job in JOBS.items() if inspect.getmodule(job) in REPORT_MODULES
]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df, capsys):
    """Return the initial physical plan, or the final plan if the DataFrame has been executed."""
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def make_skewed_df(spark, num_rows=60_000):
    """Build a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000 + 1)
    return spark.range(0, num_rows, 1, 8).withColumns(
        {"key": key, "payload": F.sha1(F.col("id").cast("string"))}
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, untidy_dir, capsys, settings, name
):
    settings(NO_BROADCAST)
    plan = get_physical_plan(JOBS[name](spark, untidy_dir), capsys)
    assert "Scan parquet" in plan
    assert not re.search(r"Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)


def test_baseline_scans_history_once_with_pushdown_and_no_shuffle_after_join(
    spark, sample_dir, capsys, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(baselines.meter_performance(spark, sample_dir), capsys)
    [history_scan] = [
        line for line in plan.splitlines() if "meter_history.parquet" in line
    ]
    assert "meter_reads.parquet" not in plan
    assert "GreaterThanOrEqual(usage_kwh,0.0)" in history_scan
    assert "GreaterThanOrEqual(interval_start_local,20" in history_scan
    assert "LessThan(interval_start_local,20" in history_scan
    post_join_plan, _ = plan.split("SortMergeJoin")
    assert "Exchange" not in post_join_plan


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("suggest_account_matches", "pattern"),
        ("device_meter_agreement", "runtime_date"),
    ],
)
def test_exploded_join_inputs_are_not_broadcast(spark, sample_dir, capsys, name, key):
    plan = get_physical_plan(JOBS[name](spark, sample_dir), capsys)
    assert set(re.findall(rf"(\w+Join) .*\b{key}#", plan)) == {"SortMergeJoin"}


@pytest.mark.parametrize(
    ("job", "key"),
    [(quality.missing_read_gaps, "event_id"), (exports.estimate_missing_reads, "day")],
)
def test_calendar_is_broadcast_when_joined_to_reads(
    spark, sample_dir, capsys, settings, job, key
):
    settings(NO_BROADCAST)
    plan = get_physical_plan(job(spark, sample_dir), capsys)
    assert set(re.findall(rf"(\w+Join) \[{key}#", plan)) == {"BroadcastHashJoin"}


def test_clean_reads_scans_files_once(spark, sample_dir, capsys):
    cleaned = clean_reads(RawSources(spark, sample_dir).read("meter_reads"))
    cleaned.toArrow()
    assert get_physical_plan(cleaned, capsys).count("FileScan") == 1


@pytest.mark.parametrize(
    "job", [devices.device_rollup, devices.device_id_mismatches, quality.audit_devices]
)
def test_responses_are_parsed_once(spark, sample_dir, capsys, job):
    result = job(spark, sample_dir)
    result.toArrow()
    assert (
        get_physical_plan(result, capsys).count(
            "from_json(StructField(body,ArrayType(StructType(StructField(requested"
        )
        == 1
    )


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, capsys, settings):
    settings(
        {
            **NO_BROADCAST,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    skewed_df = make_skewed_df(spark)
    totals = skewed_df.groupBy("key").count()
    plain_join_df = skewed_df.join(totals, "key", "left")
    skew_join_df = skew_join(skewed_df, totals, ["key"])
    assert_same_table(
        skew_join_df.toArrow(), plain_join_df.toArrow().select(skew_join_df.columns)
    )
    assert "skew=true" not in get_physical_plan(plain_join_df, capsys)
    assert "skew=true" in get_physical_plan(skew_join_df, capsys)


def test_group_totals_salt_hot_key_without_aqe(spark, settings):
    settings(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(NUM_SALT_BUCKETS),
        }
    )
    skewed_df = make_skewed_df(spark)
    with_totals = with_group_totals(
        skewed_df, ["key"], F.count("*").alias("size"), spread_by=["id"]
    )
    rows_per_partition = values(
        with_totals.groupBy(F.spark_partition_id()).agg(F.count("size").alias("rows")),
        "rows",
    )
    assert sum(rows_per_partition) == 60_000
    assert max(rows_per_partition) < 3_000
    assert collect_by_key(with_totals, "key", "size") == collect_by_key(
        skewed_df.groupBy("key").count(), "key", "count"
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [("left", [1, 2, 3]), ("inner", [1]), ("left_semi", [1]), ("left_anti", [2, 3])],
)
def test_skew_join_does_not_match_null_keys(spark, how, expected):
    left_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None)], "id int, key string"
    )
    right_df = spark.createDataFrame([("a",), (None,), (None,)], "key string")
    assert sorted(values(skew_join(left_df, right_df, ["key"], how), "id")) == expected


@pytest.mark.parametrize("partitions", [1, 5])
def test_first_and_last_per_key_are_independent_of_partitioning(spark, partitions):
    rows = [
        (None, 2, "a"),
        (None, 1, "z"),
        (None, 1, "y"),
        (None, None, "b"),
        (None, None, "c"),
    ]
    df = spark.createDataFrame(rows, "key int, rank int, label string").repartition(
        partitions
    )
    assert values(first_per_key(df, ["key"], ["rank"])) == [(None, 1, "y")]
    assert values(last_per_key(df, ["key"], ["rank"], F.count("*").alias("rows"))) == [
        (None, None, "c", 5)
    ]


def test_linking_avoids_skew_from_hot_account_and_unmatched_signups_without_aqe(
    spark, tmp_path, settings
):
    settings(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    accounts = [str(2_000_000_000 + i) for i in range(2000)]
    signups = [
        dict(device_serial=f"L-{account}", utility_account_id=accounts[0])
        for account in accounts
    ]
    signups += [
        dict(device_serial=f"H-{account}", utility_account_id=account)
        for account in accounts
    ]
    signups += [dict(customer_email=f"{account}@example.test") for account in accounts]
    customers = [
        dict(customer_id=account, utility_account_number=account)
        for account in accounts
    ]
    tables = Tables(
        RawSources(
            spark,
            write_tables(
                tmp_path, {"portal_signups": signups, "crm_customers": customers}
            ),
        )
    )

    account_stats = spark.createDataFrame(
        [(accounts[0], 1)], f"{linking.LINK_ACCOUNT} string, peak_events int"
    )
    with_attributes = linking.with_account_attributes(
        tables.linked, account_stats, tables.current_enrollments
    )
    for df in (tables.linked, with_attributes, tables.signup_master):
        rows_per_partition = Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        )
        assert rows_per_partition.total() == 6000
        assert max(rows_per_partition.values()) < 2 * 6000 / 16
