"""Test that partitions stay balanced when one key holds a third of the rows, even without adaptive query execution."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from peakledger.operators import keyed
from peakledger.operators.cohorts import Cohort, CohortTables, propagate_cohort
from peakledger.operators.keyed import HotKeys, lookup_join, salted_join
from peakledger.plans import dispatch, links, payments
from tests.support import assert_same_table, run_sql_definition, read, write_tables

NUM_TASKS = 32
NUM_HOMES = 6_000
PLACEHOLDER_ACCOUNT = "1000000000"


@pytest.fixture(autouse=True)
def without_help_from_spark(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(NUM_TASKS),
        }
    )


def collect_and_assert_no_skew(df):
    """Collect the DataFrame as an Arrow table, asserting that no partition holds three times its even share of rows."""
    table = df.withColumn("task", F.spark_partition_id()).toArrow()
    assert (
        max(Counter(table["task"].to_pylist()).values())
        < 3 * table.num_rows / NUM_TASKS
    )
    return table.drop_columns("task")


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write skewed inputs: a third of the customers share one account, and a third of the sign-ups share one serial."""
    accounts = [
        PLACEHOLDER_ACCOUNT if home % 3 == 0 else str(2_000_000_000 + home)
        for home in range(NUM_HOMES)
    ]
    # Another customer, with an unshared account, holds a third of the enrollments.
    enrolled_homes = [*range(NUM_HOMES), *[1] * (NUM_HOMES // 2)]
    tables = {
        "crm_customers": [
            dict(customer_id=f"C{i}", utility_account_number=account)
            for i, account in enumerate(accounts)
        ],
        "crm_enrollments": [
            dict(
                enrollment_id=i,
                customer_id=f"C{home}",
                program_id=1,
                status="active",
                enrolled_date="2024-01-01",
            )
            for i, home in enumerate(enrolled_homes)
        ],
        "crm_programs": [dict(program_id=1, capacity_rate_per_kw=10.0)],
        "dr_events": [dict(event_id=1, program_id=1, event_date="2024-07-20")],
        "meter_reads": [
            read(
                f"2024-07-20 {time}:00",
                kwh,
                utility_account_id=account,
                is_event_window=flag,
            )
            for account in set(accounts)
            for time, kwh, flag in (("13:45", 1.0, 0), ("14:00", 0.5, 1))
        ],
        "portal_signups": [
            dict(
                device_serial="TH-0" if home % 3 == 1 else f"TH-{home}",
                utility_account_id=account,
            )
            for home, account in enumerate(accounts)
        ],
        "device_payloads": [
            dict(
                body='{"devices": [{"device_id": "TH_0", "last_seen_timestamp": 1737000000}]}'
            )
        ],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    "job",
    [
        payments.settlement_reconciliation,
        payments.match_usage_to_customers,
        links.signup_master,
        dispatch.eligible_customer_events,
    ],
)
def test_hot_account_or_serial_produces_balanced_and_complete_output(
    spark, crowded_dir, job
):
    result = collect_and_assert_no_skew(job(spark, crowded_dir))
    assert result.num_rows >= NUM_HOMES
    assert_same_table(result, run_sql_definition(crowded_dir, job.__name__))


def test_cohort_propagation_avoids_telemetry_skew_on_hot_device(spark):
    serials = ["TH-0" if i % 3 == 0 else f"TH-{i}" for i in range(NUM_HOMES)]
    device_days = [
        (serial, date(2000, 1, 1) + timedelta(i)) for i, serial in enumerate(serials)
    ]
    telemetry_df = spark.createDataFrame(
        device_days, "device_id string, runtime_date date"
    )
    signups_df = spark.range(0, NUM_HOMES, 2).selectExpr(
        "concat('TH-', id) AS device_serial", "'1' AS utility_account_id"
    )
    stub_df = spark.range(1).selectExpr(
        "'1' AS utility_account_id",
        "'M' AS meter_id",
        "id AS event_id",
        "id AS local_ts",
        "NULL AS enrolled_date",
    )
    cohort_tables = propagate_cohort(
        CohortTables(
            signups_df, stub_df, stub_df, telemetry_df, stub_df, stub_df, stub_df
        ),
        Cohort(),
    )
    result = collect_and_assert_no_skew(cohort_tables.telemetry)
    assert Counter(result["device_id"].to_pylist()) == Counter(
        serial for serial in serials if int(serial[3:]) % 2 == 0
    )


def reference_join(rows, lookup_rows, how):
    matches = {
        row: [entry for entry in lookup_rows if entry[0] == row[1] is not None]
        for row in rows
    }
    if how in ("left_semi", "left_anti"):
        return Counter(
            row for row in rows if bool(matches[row]) == (how == "left_semi")
        )
    unmatched = [(None, None)] * (how == "left")
    return Counter(
        (*row, label) for row in rows for _, label in matches[row] or unmatched
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_reference_with_hot_null_and_duplicate_keys(
    spark, monkeypatch, how
):
    rows = [(i, [0, None, i][i % 3]) for i in range(3_000)]
    lookup_rows = [
        (0, "a"),
        (0, "b"),
        (None, "c"),
        *((i, "d") for i in range(1, 3_000, 2)),
    ]
    input_dfs = spark.createDataFrame(rows, "id int, key int"), spark.createDataFrame(
        lookup_rows, "key long, label string"
    )
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", len(lookup_rows) - 1)
    result = collect_and_assert_no_skew(
        lookup_join(*input_dfs, ["key"], how, spread_by=["id"])
    )
    assert Counter(tuple(row.values()) for row in result.to_pylist()) == reference_join(
        rows, lookup_rows, how
    )


def test_only_hot_keys_are_salted_and_inaccurate_counts_do_not_affect_results(spark):
    df = spark.range(3_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    assert list(HotKeys.of(df, "key").lanes.values()) == [171]
    assert not HotKeys.of(df, "id").lanes and not HotKeys.of(df.limit(0), "key").lanes

    wrong_hot_keys = HotKeys.of(df.withColumn("key", F.col("id") % 5 + 1), "key")
    lookup_df = spark.range(6).toDF("key")
    assert (
        salted_join(
            df, lookup_df, ["key"], "inner", spread_by=["id"], hot=wrong_hot_keys
        ).count()
        == 1004
    )
    with pytest.raises(ValueError):
        salted_join(df, df, ["key"], "full", spread_by=["id"], hot=wrong_hot_keys)


def test_salted_join_handles_null_as_only_hot_key(spark):
    df = spark.range(3_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    assert (
        collect_and_assert_no_skew(
            salted_join(df, spark.range(9).toDF("key"), ["key"], spread_by=["id"])
        ).num_rows
        == 3_000
    )
