"""Cleaning tests for each source, with hand-calculated expected values. All accounts and emails are synthetic."""

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from peakledger.operators import crm, grid, reads, signups, telemetry
from tests.support import collect_by_key, raw, read, values

NOON = datetime(2024, 7, 1, 12)


def test_signups_are_deduplicated_after_standardization(spark):
    original = dict(
        device_serial="TH-1", enrollment_date="2024-03-07", enrollment_status="active"
    )
    reformatted = dict(
        device_serial="TH_1",
        enrollment_date="3/7/2024",
        enrollment_status="Enrolled",
        iso_market="NA",
    )
    new_serial = {**original, "device_serial": "TH-2"}
    cleaned_df = signups.clean_signups(
        raw(spark, "portal_signups", [original, reformatted, new_serial])
    )
    assert sorted(values(cleaned_df, "device_serial")) == ["TH-1", "TH-2"]


def test_any_opt_out_date_overrides_enrollment_status(spark):
    rows = [
        dict(enrollment_status="ACTIVE", opt_out_date=text)
        for text in ("2024-01-01", "by phone", " ", "N/A")
    ]
    standardized_df = signups.standardize_signups(raw(spark, "portal_signups", rows))
    assert values(standardized_df, "enrollment_status") == [
        "opted_out",
        "opted_out",
        "active",
        "active",
    ]


def test_short_signup_account_ids_are_flagged_but_not_padded(spark):
    rows = [
        dict(utility_account_id=account_id)
        for account_id in ("0123456789.0", "123456789", "1.0.0", None)
    ]
    cleaned_df = signups.clean_signups(raw(spark, "portal_signups", rows))
    flags = collect_by_key(
        cleaned_df, "utility_account_id", "missing_leading_zero_flag"
    )
    assert flags == {"0123456789": False, "123456789": True, "1.0": True, "": True}


def test_duplicate_customers_are_flagged_by_exact_email_match(spark):
    emails = ["a@example.test", "a@example.test", "A@example.test", "", "", None, None]
    rows = [dict(customer_id=str(i), email=email) for i, email in enumerate(emails)]
    cleaned_df = crm.clean_customers(raw(spark, "crm_customers", rows)).orderBy(
        "customer_id"
    )
    assert values(cleaned_df, "duplicate_customer_flag") == [
        True,
        True,
        False,
        True,
        True,
        False,
        False,
    ]


def test_capacity_parsing_strips_unit_suffix(spark):
    rows = [
        dict(capacity_kw=text)
        for text in ("1.5 kW", "2", " .5KW ", "1,5", "unknown", None)
    ]
    cleaned_df = crm.clean_enrollments(raw(spark, "crm_enrollments", rows))
    assert values(cleaned_df, "capacity_kw") == [1.5, 2, 0.5, None, None, None]


def test_devices_without_runtime_history_keep_one_row(spark):
    devices = [
        dict(
            device_id="A_1",
            firmware_version=6.4,
            runtime_history=[{"date": "2024-07-01"}, {"date": "July"}],
        ),
        dict(device_id="B_1", firmware_version=12, runtime_history=[]),
        dict(device_id="C_1", firmware_version=6.0),
    ]
    bodies = [
        json.dumps({"devices": devices}),
        json.dumps({"devices": devices})[:-1],
        '{"error": "busy"}',
        None,
    ]
    payloads_df = raw(
        spark,
        "device_payloads",
        [dict(response_id=i, body=body) for i, body in enumerate(bodies)],
    )
    flattened_df = telemetry.clean_telemetry(payloads_df)
    assert values(
        flattened_df,
        "device_id",
        "firmware_version",
        "runtime_history_empty",
        "runtime_date",
    ) == [
        ("A-1", "6.4", False, date(2024, 7, 1)),
        ("A-1", "6.4", False, None),
        ("B-1", "12", True, None),
        ("C-1", "6.0", True, None),
    ]
    assert values(
        telemetry.unreadable_responses(telemetry.parse_responses(payloads_df)),
        "response_id",
    ) == [1, 2, 3]


def test_dedupe_keeps_read_from_first_file_and_treats_corrections_as_distinct(spark):
    rows = [
        read(NOON, 1.0, source_file="b"),
        read(NOON, 1.0, source_file="a"),
        read(NOON, 1.1, source_file="b"),
    ]
    deduped_df = reads.dedupe_reads(raw(spark, "meter_reads", rows))
    assert collect_by_key(deduped_df, "usage_kwh", "source_file", "copies") == {
        1.0: ("a", 2),
        1.1: ("b", 1),
    }


def test_identical_reads_are_deduplicated_across_meters_unless_key_includes_meter_id(
    spark,
):
    reads_df = raw(
        spark,
        "meter_reads",
        [read(NOON, 1.0, meter_id=meter_id) for meter_id in (None, "M2", "M1")],
    )
    assert values(reads.clean_reads(reads_df), "meter_id") == ["M1"]
    assert reads.clean_reads(reads_df, keys=(*reads.READ_KEY, "meter_id")).count() == 3


def test_only_missing_utc_timestamps_are_filled(spark):
    rows = [
        read("2024-07-01 14:00:00", 1.0, interval_start_utc=""),
        read("2024-07-01 14:00:00", 2.0, interval_start_utc="2024-07-01 19:00:00"),
        read("2024-07-01 14:00:00", 3.0, interval_start_utc="unknown"),
        read("2024-03-10 02:30:00", 4.0),
        read("2024-11-03 01:30:00", 5.0),
    ]
    utc_timestamps = collect_by_key(
        reads.clean_reads(raw(spark, "meter_reads", rows)),
        "usage_kwh",
        "interval_start_utc",
    )
    assert utc_timestamps == {
        1: datetime(2024, 7, 1, 18),
        2: datetime(2024, 7, 1, 19),
        3: None,
        4: None,
        5: None,
    }


def test_supports_per_meter_time_zones(spark):
    reads_df = raw(
        spark,
        "meter_reads",
        [read(NOON, 1.0, meter_id="east"), read(NOON, 2.0, meter_id="central")],
    )
    time_zone_col = F.when(F.col("meter_id") == "central", "America/Chicago").otherwise(
        "America/New_York"
    )
    utc_hours = collect_by_key(
        reads.clean_reads(reads_df, zone=time_zone_col),
        "meter_id",
        F.hour("interval_start_utc"),
    )
    assert utc_hours == {"east": 16, "central": 17}


def test_completeness_is_counted_per_account_event_and_file(spark):
    rows = [
        read(NOON, -1.0),
        read(NOON, 2.0, meter_id="M2"),
        read(NOON, None, meter_id=None),
        read(NOON, 4.0, source_file="late"),
        read(NOON, 5.0, event_id=None),
    ]
    cleaned_df = reads.clean_reads(raw(spark, "meter_reads", rows))
    assert collect_by_key(
        cleaned_df, "usage_kwh", "is_error", "intervals_expected", "intervals_actual"
    ) == {
        -1: (True, 48, 3),
        2: (False, 48, 3),
        None: (False, 48, 3),
        4: (False, 24, 1),
        5: (False, None, None),
    }


def test_peak_threshold_is_interpolated_from_in_season_demand(spark):
    rows = [
        dict(period=f"2024-07-{day:02d}", iso_market="A", demand_mwh=float(day))
        for day in range(1, 11)
    ]
    rows += [
        dict(period="2024-01-01", iso_market=market, demand_mwh=50.0) for market in "AB"
    ]
    peaks_df = grid.flag_peak_days(grid.clean_grid(raw(spark, "grid_demand", rows)))
    assert collect_by_key(peaks_df, "iso_market", F.round("peak_threshold", 9)) == {
        "A": 9.1,
        "B": None,
    }
    assert sorted(values(peaks_df.filter(F.col("is_peak")), "period")) == [
        date(2024, 1, 1),
        date(2024, 7, 10),
    ]
