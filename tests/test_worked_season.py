"""End-to-end tests on a synthetic season of four customers and three events, with hand-calculated expected values.

Customer A is enrolled twice and reduces load on two consecutive days. B, whose account number is missing its leading
zero in the CRM, increases load during the first event. C never enrolled, D has no meter reads, and one metered account
has no matching customer.
"""

import json
from datetime import date, datetime

import pytest

from peakledger.jobs import JOBS
from peakledger.operators.growth import DECLINING
from tests.support import collect_by_key, read, values, write_tables

A = "1000000001"
B = "0200000002"
D = "1000000004"
NOBODY = "9000000009"
JANUARY_10 = date(2024, 1, 10)
MARCH_1 = date(2024, 3, 1)
JULY_20 = date(2024, 7, 20)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_event_reads(account_id, meter_id, event_id, before, during):
    common_fields = dict(
        utility_account_id=account_id, meter_id=meter_id, event_id=event_id
    )
    return [
        read(datetime(2024, 7, 19 + event_id, 13, 45), before, **common_fields),
        read(
            datetime(2024, 7, 19 + event_id, 14),
            during,
            is_event_window=1,
            **common_fields,
        ),
    ]


def make_non_event_day_history(day_offset):
    before = datetime(2024, 7, 10 + day_offset, 13, 45)
    during = datetime(2024, 7, 10 + day_offset, 14)
    return table(
        "utility_account_id meter_id interval_start_local usage_kwh",
        (A, "M1", before, 1.0),
        (A, "M1", during, 1.5),
        (B, "M2", before, 1.0),
        (B, "M2", during, 1.0),
        (A, "M4", during, 0.25 + 0.025 * day_offset),
    )


FULL_DOCUMENT = {
    "device_id": "TH_1",
    "firmware_version": 6.4,
    "last_seen_timestamp": 1_700_000_000,
    "location": {"state": "OH"},
    "runtime_history": [{"date": "2024-07-20"}, {"date": "2024-07-21"}],
}
SEASON_TABLES = {
    "crm_programs": table(
        "program_id capacity_rate_per_kw", (1, 10.0), (2, 20.0), (3, None)
    ),
    "crm_partners": table(
        "partner_id partner_name revenue_share_pct", (1, "Acme", 0.25)
    ),
    "dr_events": table(
        "event_id program_id event_date mw_called mw_delivered",
        (3, 2, "soon", 1.0, None),
        (2, 1, "2024-07-21", 0.0, 1.0),
        (1, 1, "2024-07-20", 8.0, 5.06),
    ),
    "crm_customers": table(
        "customer_id utility_account_number email",
        ("A", A, "shared@example.test"),
        ("B", B[1:], "b@example.test"),
        ("C", " ", None),
        ("D", D, "shared@example.test"),
    ),
    "crm_enrollments": table(
        "enrollment_id customer_id program_id partner_id enrolled_date status capacity_kw notes",
        (1, "A", 1, 1, "2024-01-10", "active", "2 kW", None),
        (2, "A", 1, 1, "2024-07-21", "active", "3", ""),
        (3, "B", 1, 9, "2024-03-01T12:00:00Z", "active", "1.5", " "),
        (4, "D", 1, 1, "2024-03-02", "pending", None, None),
        (5, "D", 2, 1, "2024-03-02", "active", "4", None),
        (6, "X", 1, 1, "2024-07-20", "active", "1", None),
    ),
    "portal_signups": table(
        "device_serial partner_name utility_account_id iso_market enrollment_date enrollment_status opt_out_date "
        "signup_incentive_paid customer_email",
        *[
            (
                "TH-1",
                "Acme",
                A,
                "LAKE",
                "2023-07-31",
                "active",
                None,
                "Yes",
                "a@example.test",
            )
        ]
        * 2,
        ("TH_2", "Bolt", A, "MESA", "2024-08-05", "Enrolled", None, None, None),
        ("TH-3", "Acme", B, "LAKE", "07/15/2023", "inactive", "2024-01-15", None, None),
        ("TH-4", "Bolt", None, "LAKE", "2024-07-22", None, None, None, None),
        ("TH-5", "Bolt", D, "LAKE", "2024-07-23", "pending", None, None, None),
    ),
    "meter_reads": [
        *make_event_reads(A, "M1", 1, 1.0, 0.5),
        *make_event_reads(A, "M1", 1, 1.0, 0.5)[:1],
        read(datetime(2024, 7, 20, 10), -1.0, data_quality_flag="E"),
        *make_event_reads(A, "M1", 2, 1.0, 0.99),
        *make_event_reads(B, "M2", 1, 1.0, 1.25),
        *make_event_reads(NOBODY, "M3", 1, 2.0, 1.0),
    ],
    "meter_history": [
        row
        for day_offset in range(10)
        for row in make_non_event_day_history(day_offset)
    ],
    "grid_demand": table(
        "iso_market period avg_temperature_f",
        *(("LAKE", f"2024-07-1{offset}", 70.0 + offset) for offset in range(10)),
    ),
    "device_payloads": table(
        "response_id body",
        (
            1,
            json.dumps(
                {"requested": 3, "devices": [FULL_DOCUMENT, {"device_id": "TH-2"}]}
            ),
        ),
        (2, '{"requested": 5, "devices": ['),
        (3, None),
    ),
}

# Report name -> (columns to check, all expected rows in output order).
EXPECTED_REPORTS = {
    # The mean rate is $15. Acme's incentives are 7.50 + 3.825 + 0, rounded half up to the nearest cent.
    "settlement_by_partner": (
        "segment events_participated avg_kw_reduced total_incentive_usd negative_cases",
        [("Acme", 3, 1.68, 11.33, 1), ("Unknown", 1, None, 0.0, 0)],
    ),
    "settlement_totals": ("total_settlement_usd negative_cases", [(11.33, 1)]),
    # A is paid twice, and sheds 0.5 and 0.255 kW against the baseline. B sheds -0.125 kW. Their program pays $10.
    "settlement_incentive_bridge": (
        "event_id settlement_usd coverage_usd repeats_usd baseline_usd floor_usd rate_usd incentive_usd",
        [
            (1, 30.0, 0.0, -20.0, -6.25, 1.25, 2.5, 7.5),
            (2, 0.8, 0.0, -0.4, 2.15, 0.0, 1.275, 3.825),
        ],
    ),
    # A earns $20 and $0.40 on each of two enrollments. B's load rose by 1 kW, under an unknown partner.
    "partner_revenue_share": (
        "partner_id event_month partner_name settlement_rows customers revenue_usd partner_share_usd",
        [
            (1, date(2024, 7, 1), "Acme", 4, 1, 40.8, 10.2),
            (9, date(2024, 7, 1), None, 1, 1, -10.0, None),
        ],
    ),
    "meter_data_tie_out": (
        "event_id raw_rows clean_rows removed_rows error_rows settled_rows unsettled_rows settled_kwh unsettled_kwh",
        [(1, 8, 7, 1, 1, 4, 2, 3.75, 3.0), (2, 2, 2, 0, 0, 2, 0, 1.99, 0.0)],
    ),
    # B enrolled exactly 365 days before the reporting date, and D a day later.
    "crm_funnel": (
        "stage_order customer_count pct_of_leads",
        [
            (1, 6, 100.0),
            (2, 5, 83.3),
            (3, 5, 83.3),
            (4, 4, 66.7),
            (5, 3, 50.0),
            (6, 2, 33.3),
        ],
    ),
    "portal_funnel": (
        "customers conversion_pct is_largest_dropoff",
        [
            (5, None, False),
            (4, 80.0, False),
            (4, 100.0, False),
            (2, 50.0, True),
            (2, 100.0, False),
            (1, 50.0, False),
        ],
    ),
    "funnel_dropoff": (
        "authorization_pct largest_dropoff_stage dropoff_conversion_pct",
        [(80.0, "active_enrolled", 50.0)],
    ),
    "partner_trend": (
        "partner_name latest_week latest_enrolled previous_enrolled trend",
        [("Bolt", date(2024, 8, 5), 1, 2, DECLINING)],
    ),
    # TH-3 opted out exactly six months after enrolling.
    "signup_cohort_retention": (
        "partner_name months_after due retained retention_pct",
        [("Acme", 3, 2, 2, 100.0), ("Acme", 6, 2, 1, 50.0), ("Acme", 12, 2, 1, 50.0)],
    ),
    # 5.06 of 8 MW is exactly 63.25%.
    "event_delivery": (
        "event_id performance_pct enrolled_customers responded_customers customer_response_pct",
        [(1, 63.3, 4, 3, 75.0), (2, None, 4, 3, 75.0), (3, None, 0, 0, None)],
    ),
    # A's pledged capacity rises from 2 to 3 kW on the day of the second event.
    "capacity_realization": (
        "event_id pledged_customers pledged_kw metered_pledged_kw delivered_kw realization_pct",
        [
            (1, 3, 4.5, 3.5, 3.0, 600 / 7),
            (2, 3, 5.5, 3.0, 2.04, 68.0),
            (3, 0, 0.0, 0.0, 0.0, None),
        ],
    ),
    "baseline_method_comparison": (
        "event_id accounts mean_simple_kw mean_cbl_kw mean_abs_gap_kw verdict_conflicts",
        [(1, 2, 0.5, 1.5, 1.0, 0), (2, 1, 0.04, 2.04, 2.0, 1)],
    ),
    "response_fatigue": (
        "day_in_a_row meter_events responses response_pct mean_kw_reduced",
        [(1, 2, 1, 50.0, 1.5), (2, 1, 1, 100.0, 2.04)],
    ),
}
# Per-meter and per-customer outputs, whose row order is not guaranteed.
EXPECTED_LISTS = {
    "meter_incentives": (
        "meter_id event_id cbl_kw actual_kw reduction_kw responded_flag negative_reduction incentive_usd",
        [
            ("M1", 1, 0.75, 0.25, 0.5, True, False, 7.5),
            ("M1", 2, 0.75, 0.495, 0.255, True, False, 3.825),
            ("M2", 1, 0.5, 0.625, -0.125, False, True, 0.0),
            ("M3", 1, None, 0.5, None, False, False, None),
        ],
    ),
    "eligible_customer_events": (
        "event_id customer_id eligible_since has_reads",
        [
            (1, "A", JANUARY_10, True),
            (1, "B", MARCH_1, True),
            (1, "X", JULY_20, False),
            (2, "A", JANUARY_10, True),
            (2, "B", MARCH_1, False),
            (2, "X", JULY_20, False),
        ],
    ),
    "weather_load_models": (
        "meter_id days_used kw_per_degree kw_at_75f rmse_kw",
        [
            ("M1", 10, 0.0, 5.0, 0.0),
            ("M2", 10, 0.0, 4.0, 0.0),
            ("M4", 10, 0.1, 1.5, 0.0),
        ],
    ),
}
# Expected non-zero metrics per audit. TH-4's null account ID becomes an empty string, which counts as a short account.
EXPECTED_AUDITS = {
    "audit_portal": "rows_in=6 rows_out=5 recognised_dates=6 status_variants=1 underscore_serials=1 "
    "boolean_spellings=2 duplicate_rows=2 dates_parsed=6 statuses_mapped=3 duplicates_removed=1 missing_emails=4 "
    "missing_statuses=1 short_accounts=1",
    "audit_crm": "rows_in=17 rows_out=17 shared_emails=2 short_accounts=2 capacities_with_unit=1 dates_with_time=1 "
    "enrollments_with_notes=1",
    "audit_devices": "rows_in=3 rows_out=3 unreadable_responses=2 devices_returned=2 empty_histories=1 "
    "times_converted=1 underscore_ids=1 devices_without_location=1 numeric_firmware_rows=2 missing_firmware_rows=1",
    "audit_reads": "rows_in=10 rows_out=9 duplicate_rows=2 negative_reads=1 utc_missing=9 groups_with_gaps=4 "
    "duplicates_removed=1 utc_filled=9 estimated_reads=1",
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    inputs = write_tables(tmp_path_factory.mktemp("season"), SEASON_TABLES)
    store = str(tmp_path_factory.mktemp("store"))
    JOBS["refresh_all_stages"](spark, inputs, store)
    return lambda name: JOBS[name](spark, inputs, store)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_returns_expected_rows_in_order(run, name):
    columns, expected = EXPECTED_REPORTS[name]
    assert values(run(name), *columns.split()) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


@pytest.mark.parametrize("name", EXPECTED_LISTS)
def test_detail_output_returns_expected_rows_in_any_order(run, name):
    columns, expected = EXPECTED_LISTS[name]
    assert sorted(values(run(name), *columns.split())) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


@pytest.mark.parametrize("name", EXPECTED_AUDITS)
def test_audit_returns_expected_nonzero_metrics(run, name):
    counts = collect_by_key(run(name), "metric", "n")
    assert {f"{metric}={count}" for metric, count in counts.items() if count} == set(
        EXPECTED_AUDITS[name].split()
    )
