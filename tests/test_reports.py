"""Hand-calculated test cases for settlement and reports. All accounts and notes are synthetic."""

import itertools
from datetime import date, datetime, timedelta

import pytest

from peakledger.operators import (
    checks,
    events,
    feeds,
    fleet,
    growth,
    notes,
    read_quality,
    settlement,
)
from peakledger.operators.reads import get_usable_reads
from peakledger.operators.signups import clean_signups
from peakledger.operators.telemetry import clean_telemetry
from peakledger.sources.schemas import CRM_TABLES
from tests.support import collect_by_key, raw, read, values


def make_meter_reads(usages, **overrides):
    """Build consecutive 15-minute reads. Reads after the first 16 are in the event window."""
    start_time = datetime(2024, 7, 20, 10)
    return [
        read(
            start_time + timedelta(minutes=15 * slot),
            kwh,
            is_event_window=int(slot >= 16),
            **overrides,
        )
        for slot, kwh in enumerate(usages)
    ]


def settle(spark, rows, accounts=("1000000001",), rate=8.5):
    customers = list(enumerate(accounts))
    return settlement.settle(
        get_usable_reads(raw(spark, "meter_reads", rows)),
        raw(
            spark,
            "crm_customers",
            [
                dict(customer_id=f"c{n}", utility_account_number=account)
                for n, account in customers
            ],
        ),
        raw(
            spark,
            "crm_enrollments",
            [
                dict(enrollment_id=n, customer_id=f"c{n}", program_id=1)
                for n, _ in customers
            ],
        ),
        raw(spark, "crm_programs", [dict(program_id=1, capacity_rate_per_kw=rate)]),
        raw(spark, "dr_events", [dict(event_id=1, program_id=1)]),
    )


@pytest.mark.parametrize(
    ("usages", "expected"),
    [
        ([1.3] * 16 + [0.8] * 8, [(5.2, 3.2, 2.0, 17.0, 0)]),
        ([1.0] * 16 + [1.0025] * 8, [(4.0, 4.01, -0.01, -0.09, 1)]),
        ([0.1] * 16 + [0.1] * 3, [(0.4, 0.4, 0.0, 0.0, 0)]),
        ([1.0] * 16 + [None] * 8, [(4.0, None, None, None, 0)]),
        ([1.0] * 16 + [-1.0] * 8, []),
    ],
    ids=["worked example", "half a cent", "no change", "no usage", "only errors"],
)
def test_settlement(spark, usages, expected):
    columns = [
        "baseline_kw",
        "event_kw",
        "reduction_kw",
        "revenue_usd",
        "negative_reduction_flag",
    ]
    assert values(settle(spark, make_meter_reads(usages)), *columns) == expected


def test_shared_account_is_settled_per_customer_and_reported_as_double_settled(spark):
    statement = settle(
        spark,
        make_meter_reads([1.3] * 16 + [0.8] * 8),
        ["1000000001", "001000000001", " 1000000001", None],
    )
    assert sorted(values(statement, "customer_id")) == ["c0", "c1"]
    assert values(
        settlement.find_double_settled_accounts(statement),
        "customers",
        "paid_usd",
        "excess_usd",
    ) == [(2, 34, 17)]


def test_statement_diff_reports_added_removed_and_changed_lines(spark):
    rows = make_meter_reads([1.3] * 16 + [0.8] * 8)
    before = settle(spark, rows, ["1000000001", "1000000001", None])
    after = settle(spark, rows, [None, "1000000001", "1000000001"], rate=9.0)
    changes = collect_by_key(
        settlement.diff_statements(before, after), "change_type", "adjustment_usd"
    )
    assert changes == {"removed": -17, "changed": 1, "added": 18}
    assert settlement.diff_statements(after, after).isEmpty()


def test_weekly_registrations_split_at_year_boundary(spark):
    days = ["2024-12-30", "2024-12-30", "2025-01-01"]
    rows = [
        dict(device_serial=str(i), enrollment_date=day) for i, day in enumerate(days)
    ]
    weeks = growth.count_weekly_registrations(
        clean_signups(raw(spark, "portal_signups", rows))
    )
    assert collect_by_key(
        weeks, "enroll_week", "week_start_date", "wow_device_change", "wow_growth_pct"
    ) == {
        "2024-W53": (date(2024, 12, 30), 2, None),
        "2025-W00": (date(2024, 12, 30), -1, -50.0),
    }


def test_enrollment_kpis_use_as_of_date(spark):
    rows = [
        dict(enrollment_date="2024-03-04", opt_out_date="3/20/2024"),
        dict(enrollment_date="2024-05-01"),
    ]
    cleaned = clean_signups(raw(spark, "portal_signups", rows))
    columns = ["as_of", "churned_this_month", "new_this_week"]
    assert values(growth.enrollment_kpis(cleaned), *columns) == [
        (date(2024, 5, 1), 0, 1)
    ]
    assert values(growth.enrollment_kpis(cleaned, date(2024, 3, 10)), *columns) == [
        (date(2024, 3, 10), 1, 2)
    ]
    assert values(growth.enrollment_kpis(cleaned.limit(0)), *columns) == [(None, 0, 0)]


@pytest.mark.parametrize(("once_per_account", "missing"), [(False, 4), (True, 2)])
def test_account_with_two_meters_counts_twice_unless_once_per_account(
    spark, once_per_account, missing
):
    cleaned = get_usable_reads(
        raw(
            spark,
            "meter_reads",
            make_meter_reads([1.0] * 24) + make_meter_reads([2.0] * 22, meter_id="M2"),
        )
    )
    by_file = read_quality.summarize_quality_by_file(cleaned, once_per_account)
    by_event = read_quality.summarize_quality_by_event(cleaned, once_per_account)
    assert values(
        by_file, "total_missing_intervals", "pct_missing", "needs_manual_followup"
    ) == [(missing, 4.2, 0)]
    assert values(by_event, "missing_intervals", "pct_missing", "needs_followup") == [
        (missing, 4.2, False)
    ]


def test_finds_leading_interior_and_trailing_read_gaps(spark):
    rows = [
        row
        for slot, row in enumerate(make_meter_reads([1.0] * 24))
        if slot not in (0, 1, 15, 21, 22, 23)
    ]
    calendar = raw(
        spark,
        "dr_events",
        [dict(event_id=1, event_date="2024-07-20", event_start_time="14:00")],
    )
    gaps = read_quality.find_missing_read_gaps(
        raw(spark, "meter_reads", rows * 2), calendar
    )
    assert collect_by_key(gaps, "gap_start", "missing_slots", "touches_event") == {
        datetime(2024, 7, 20, 10, 0): (2, False),
        datetime(2024, 7, 20, 13, 45): (1, False),
        datetime(2024, 7, 20, 15, 15): (3, True),
    }


def test_delivery_summary_counts_first_reads_corrections_and_repeats_in_late_file(
    spark,
):
    late_reads = make_meter_reads(
        [1.0, 1.5, 1.0], source_file="late", received_at=datetime(2024, 8, 1)
    )
    deliveries = feeds.summarize_file_deliveries(
        raw(
            spark,
            "meter_reads",
            [*make_meter_reads([1.0, 1.0], source_file="on time"), *late_reads],
        )
    )
    counts = collect_by_key(
        deliveries, "source_file", "days_late", "first_reads", "corrections", "repeats"
    )
    assert counts == {"on time": (1, 2, 0, 0), "late": (12, 1, 1, 1)}


def test_spike_detection_compares_against_other_reads_of_same_meter(spark):
    usages = {
        "spiked": [0.1, 0.3, -9.0, None, 1.1],
        "at the limit": [0.2, 1.0],
        "idle": [0.0] * 23 + [500.0],
        "waking up": [0.001, 0.5],
        "alone": [8.0],
        None: [0.4, 9.0],
    }
    rows = [
        row
        for meter, usage in usages.items()
        for row in make_meter_reads(usage, meter_id=meter)
    ]
    spikes = feeds.detect_usage_spikes(
        get_usable_reads(raw(spark, "meter_reads", rows))
    )
    assert collect_by_key(spikes, "meter_id", "usage_kwh", "typical_kwh") == {
        "spiked": pytest.approx((1.1, 0.2)),
        "idle": (500.0, 0.0),
        None: pytest.approx((9.0, 0.4)),
    }


def test_meter_time_zone_is_inferred_by_majority_vote(spark):
    utc_hours = {
        "central": [19, 19, 18, None],
        "tied": [19, 18],
        "elsewhere": [3],
        "silent": [None],
    }
    rows = [
        read(
            "2024-07-20 14:00:00",
            1.0,
            meter_id=meter,
            interval_start_utc=hour and f"2024-07-20 {hour:02d}:00:00",
        )
        for meter, hours in utc_hours.items()
        for hour in hours
    ]
    zones = collect_by_key(
        feeds.infer_meter_time_zones(raw(spark, "meter_reads", rows)),
        "meter_id",
        "time_zone",
    )
    assert zones == {
        "central": "America/Chicago",
        "tied": "America/New_York",
        "elsewhere": None,
        "silent": None,
    }


def test_event_status_thresholds_apply_after_rounding(spark):
    delivered = enumerate([1.699, 1.698, 1.399, 1.398, None])
    calendar = raw(
        spark,
        "dr_events",
        [dict(event_id=n, mw_called=2.0, mw_delivered=mw) for n, mw in delivered],
    )
    empty_performance = spark.createDataFrame(
        [],
        "event_id bigint, participation_rate_pct double, avg_performance_pct double, total_mw_delivered double",
    )
    scorecard = events.build_event_scorecard(calendar, empty_performance).orderBy(
        "event_id"
    )
    assert values(scorecard, "performance_status") == [
        "green",
        "yellow",
        "yellow",
        "red",
        "red",
    ]


def test_partner_aliases_map_portal_names_to_crm_names(spark):
    signups = clean_signups(
        raw(spark, "portal_signups", [dict(device_serial="TH-1", partner_name="acme")])
    )
    partners = raw(
        spark,
        "crm_partners",
        [dict(partner_id=1, partner_name="Acme Inc", revenue_share_pct=0.2)],
    )
    empty_telemetry = clean_telemetry(raw(spark, "device_payloads", []))
    for aliases, expected_share in ((None, None), ({"acme": "Acme Inc"}, 0.2)):
        health = fleet.compute_device_health(
            signups, empty_telemetry, partners, partner_aliases=aliases
        )
        assert values(
            health, "partner_name", "revenue_share_pct", "online_last_7d"
        ) == [("acme", expected_share, None)]


def test_counts_primary_key_and_not_null_violations(spark):
    required_fields = dict(
        partner_name="", contract_start_date="2021-01-01", revenue_share_pct=0.1
    )
    tables = {name: raw(spark, name, []) for name in CRM_TABLES}
    tables["crm_partners"] = raw(
        spark,
        "crm_partners",
        [dict(partner_id=key, **required_fields) for key in (1, 1, 2, None)],
    )
    result = checks.check_constraints(tables).collect()
    assert len(result) == 37
    assert {
        (row.column_name, row.rule_name): row.violations
        for row in result
        if row.violations
    } == {
        ("partner_id", "primary_key"): 3,
        ("partner_id", "not_null"): 1,
    }


def test_note_conflicts_use_last_status_statement(spark):
    filler = "Dog in the yard, phone ahead.\n" * 2000
    cases = [
        ("active", "Rang us to leave the scheme; form not keyed in yet.", "opted_out"),
        ("Active ", "Thermostat OFFLINE since May", "inactive"),
        (
            "opted_out",
            "Opted out in May. Changed their mind and wants to stay in. Tenant pays.",
            "active",
        ),
        ("pending", f"{filler}Paperwork finished long ago.", "active"),
        ("active", "Opted out in May.\nRe-enrolled in June.", None),
        ("active", "Has not opted out. Doesn't want to leave the program.", None),
        ("active", "Customer cancelled.", "opted_out"),
        ("active", "No longer wants to participate.", "opted_out"),
        ("active", "Opted out and refuses to rejoin.", "opted_out"),
        ("active", "Sent the opt-out FAQ.", None),
        ("active", "Asked how to opt out, but is happy for now.", None),
        ("active", "Cancelled the installer's visit. Have they moved out?", None),
        ("opted_out", "Declined to re-enroll.", None),
        ("opted_out", "Unit has been dark for weeks.", None),
        ("suspended", "Unit has been dark for weeks.", None),
        ("inactive", filler, None),
        ("inactive", None, None),
    ]
    rows = [
        dict(enrollment_id=i, status=status, notes=text)
        for i, (status, text, _) in enumerate(cases)
    ]
    conflicts = notes.find_note_status_conflicts(raw(spark, "crm_enrollments", rows))
    expected = {
        i: implied_status
        for i, (_, _, implied_status) in enumerate(cases)
        if implied_status
    }
    assert collect_by_key(conflicts, "enrollment_id", "implied_status") == expected
    details = collect_by_key(
        conflicts, "enrollment_id", "evidence", "status_statements", "notes_disagree"
    )
    assert details[2] == ("Changed their mind and wants to stay in.", 2, True)


def test_note_conflicts_across_status_and_sentence_combinations(spark):
    status_by_sentence = {
        "Vendor sheet lists this home as live.": "active",
        "They moved out last week!": "opted_out",
        "The wall unit was unplugged;": "inactive",
        "Prefiere avisos en español.": None,
    }
    conflicting_statuses = {
        "active": {"opted_out", "inactive"},
        "pending": {"active", "opted_out"},
        "opted_out": {"active"},
    }
    cases = list(
        enumerate(
            itertools.product(
                conflicting_statuses, itertools.product(status_by_sentence, repeat=3)
            )
        )
    )
    expected = {}
    for i, (status, sentences) in cases:
        implied_statuses = [
            status_by_sentence[sentence]
            for sentence in sentences
            if status_by_sentence[sentence]
        ]
        if implied_statuses and implied_statuses[-1] in conflicting_statuses[status]:
            expected[i] = (
                implied_statuses[-1],
                len(implied_statuses),
                len(set(implied_statuses)) > 1,
            )

    rows = [
        dict(enrollment_id=i, status=status, notes=" ".join(call_log))
        for i, (status, call_log) in cases
    ]
    conflicts = notes.find_note_status_conflicts(raw(spark, "crm_enrollments", rows))
    assert (
        collect_by_key(
            conflicts,
            "enrollment_id",
            "implied_status",
            "status_statements",
            "notes_disagree",
        )
        == expected
    )


# Synthetic holdout set, written after the phrase patterns. Do not tune the patterns on it: it measures what they miss.
UNSEEN_NOTES = {
    "opted_out": [
        "Resident terminated the contract on Friday.",
        "She quit last month because of the heat.",
        "Family sold the house in April.",
        "He told us he is done with us.",
        "Please take this home off the list.",
        "Dropped out after the second event.",
        "Was thinking of staying but has now withdrawn.",
        "They don't wish to continue.",
        "Account closed at the owner's request.",
        "Asked to be removed from the plan.",
    ],
    "active": [
        "Rejoined over the phone this morning.",
        "Was going to cancel, then agreed to stay.",
        "Took part in all three July calls.",
        "Everything is up and running again.",
        "Registration was completed by the installer.",
        "Responds to every dispatch.",
    ],
    "inactive": [
        "Router died, so the unit went offline.",
        "Landlord had the thermostat uninstalled.",
        "No heartbeat since March.",
        "Device stopped reporting after the storm.",
    ],
    None: [
        "Left a voicemail.",
        "Opted out of Tuesday's event only.",
        "Might leave the program if the rate drops.",
        "Technician cancelled on us.",
        "Mailed the re-enrollment offer.",
        "Is the unit still offline?",
        "Wanted to know whether neighbours had opted in.",
        "Call got disconnected.",
        "Has no plans to cancel.",
        "Prefers texts after six.",
    ],
}


def test_status_patterns_meet_precision_and_recall_thresholds_on_holdout_set(spark):
    cases = [
        (label, sentence)
        for label, sentences in UNSEEN_NOTES.items()
        for sentence in sentences
    ]
    rows = [
        dict(enrollment_id=i, status=status, notes=sentence)
        for i, (_, sentence) in enumerate(cases)
        for status in ("active", "pending")
    ]
    predictions = collect_by_key(
        notes.find_note_status_conflicts(raw(spark, "crm_enrollments", rows)),
        "enrollment_id",
        "implied_status",
    )
    num_correct = sum(
        cases[i][0] == implied_status for i, implied_status in predictions.items()
    )
    num_labelled = sum(label is not None for label, _ in cases)
    print(
        f"{num_correct} right of {len(predictions)} found and of {num_labelled} labelled"
    )
    assert num_correct >= 0.8 * len(predictions)
    assert num_correct >= 0.6 * num_labelled
