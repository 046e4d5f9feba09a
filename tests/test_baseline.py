"""Tests for the high-5-of-10 baseline, with hand-calculated expected values."""

from datetime import date, datetime, timedelta

import pytest

from peakledger.operators import accuracy, baseline, performance
from peakledger.operators.baseline import HIGH_5_OF_10, BaselineRules
from peakledger.operators.reads import get_usable_reads
from tests.support import collect_by_key, raw, read, values

START = datetime(2024, 7, 20, 14)
READ_INTERVAL = timedelta(minutes=15)


def make_event_reads(before=1.3, during=0.8, start=START):
    return [
        read(
            start + slot * READ_INTERVAL,
            during if slot >= 0 else before,
            is_event_window=int(slot >= 0),
        )
        for slot in range(-16, 8)
    ]


def day(days_before, afternoon_kwh, morning_kwh=1.0, start=START):
    """Build one day of meter history: eight morning slots and eight event-window slots."""
    window_start = start - timedelta(days_before)
    return [
        read(
            None,
            afternoon_kwh if slot >= 0 else morning_kwh,
            interval_start_local=window_start + slot * READ_INTERVAL,
        )
        for slot in range(-8, 8)
    ]


def make_ten_day_history():
    """Build ten days with afternoon usage of 1.0, 1.1, ... 1.9 kWh per slot, going back from the day before the event."""
    return [
        row
        for days_before in range(1, 11)
        for row in day(days_before, round(0.9 + days_before / 10, 1))
    ]


def run_match_history(spark, reads, history, event_days=(), rules=HIGH_5_OF_10):
    slots_df = baseline.build_event_slots(
        get_usable_reads(raw(spark, "meter_reads", reads)), rules
    )
    events_df = raw(
        spark, "dr_events", [dict(event_date=event_day) for event_day in event_days]
    )
    return baseline.join_lookback_history(
        slots_df, raw(spark, "meter_history", history), events_df, rules
    )


def compute_baseline_row(spark, reads, history, rules=HIGH_5_OF_10):
    [row] = performance.compute_meter_performance(
        run_match_history(spark, reads, history, rules=rules), rules
    ).collect()
    return row


def test_performance_matches_worked_example(spark):
    meters_df = performance.compute_meter_performance(
        run_match_history(spark, make_event_reads(), make_ten_day_history())
    )
    [meter] = meters_df.collect()
    assert (
        meter.morning_adjustment_factor,
        meter.avg_kw_reduced,
        meter.responded_flag,
    ) == (1.2, 4.96, True)
    assert (meter.total_cbl_kwh, meter.total_actual_kwh, meter.total_reduction_kwh) == (
        16.32,
        6.4,
        9.92,
    )
    assert meter.baseline_quality_score == 100

    [event] = performance.event_performance(
        meters_df, raw(spark, "dr_events", [])
    ).collect()
    assert (event.total_mw_delivered, event.avg_performance_pct) == pytest.approx(
        (0.00496, 60.7843), rel=1e-5
    )
    assert (event.participation_rate_pct, event.mw_called) == (100, None)


def test_lookback_excludes_event_incomplete_and_out_of_range_days(spark):
    negative_usage_day = day(3, 1.0)
    negative_usage_day[-1]["usage_kwh"] = -1.0
    afternoon_only_day = day(4, 1.0)[8:]
    history = [
        *day(0, 1.0),
        *day(1, 1.0),
        *day(2, 1.0)[:-1],
        *negative_usage_day,
        *afternoon_only_day,
        *day(45, 1.0),
        *day(46, 1.0),
    ]
    days_df = baseline.lookback_days(
        run_match_history(spark, make_event_reads(), history, event_days=["2024-07-19"])
    )
    assert sorted(values(days_df, "lookback_date")) == [
        date(2024, 6, 5),
        date(2024, 7, 16),
    ]


def test_lookback_uses_latest_ten_days_and_breaks_ties_by_recency(spark):
    history = [
        row for days_before in range(1, 11) for row in day(days_before, 1.0)
    ] + day(11, 9.0)
    selected_by_date = collect_by_key(
        baseline.lookback_days(run_match_history(spark, make_event_reads(), history)),
        "lookback_date",
        "selected",
    )
    assert selected_by_date == {
        START.date() - timedelta(days_before): days_before <= 5
        for days_before in range(1, 11)
    }


def test_lookback_handles_year_boundary_and_unaligned_start_time(spark):
    start = datetime(2025, 1, 2, 14, 5)
    history = [
        *day(1, 1.0, start=start),
        *day(40, 2.0, start=start),
        *day(2, 9.0, start=start.replace(minute=0)),
    ]
    days_df = baseline.lookback_days(
        run_match_history(spark, make_event_reads(start=start), history)
    )
    assert collect_by_key(days_df, "lookback_date", "event_kwh") == {
        date(2025, 1, 1): 8.0,
        date(2024, 11, 23): 16.0,
    }


def test_duplicate_history_reads_are_averaged_before_averaging_across_days(spark):
    slots_df = baseline.compute_slot_baseline(
        run_match_history(
            spark, make_event_reads(), day(1, 1.0) * 3 + day(1, 5.0) + day(2, 4.0)
        )
    )
    assert set(
        values(slots_df.filter(slots_df.phase == "event"), "days_used", "baseline_kwh")
    ) == {(2, 3.0)}


@pytest.mark.parametrize(
    ("before", "morning", "factor"),
    [(1.1, 1.0, 1.1), (0.1, 1.0, 0.8), (5.0, 1.0, 1.2), (1.1, 0.0, 1.0)],
)
def test_morning_adjustment_is_capped(spark, before, morning, factor):
    assert (
        compute_baseline_row(
            spark, make_event_reads(before), day(1, 1.0, morning)
        ).morning_adjustment_factor
        == factor
    )


def test_reduction_equal_to_threshold_is_not_a_response(spark):
    meter = compute_baseline_row(
        spark, make_event_reads(before=1.0, during=1.075), day(1, 1.1)
    )
    assert (meter.avg_kw_reduced, meter.responded_flag) == (0.1, False)


def test_meter_without_history_is_retained_with_null_baseline(spark):
    meter = compute_baseline_row(spark, make_event_reads(), [])
    assert (meter.total_cbl_kwh, meter.avg_kw_reduced, meter.total_actual_kwh) == (
        None,
        None,
        6.4,
    )
    assert (
        meter.responded_flag,
        meter.baseline_quality_score,
        meter.morning_adjustment_factor,
    ) == (False, 65, 1.0)


def test_each_data_quality_issue_lowers_quality_score(spark):
    history_with_estimated_read = make_ten_day_history()
    history_with_estimated_read[0][
        "data_quality_flag"
    ] = "E"  # Morning read on a day not selected for the baseline.
    history_at_variance_limit = day(1, 0.7) + day(2, 1.0) + day(3, 1.3)
    history_by_score = {
        80: history_with_estimated_read,
        65: history_at_variance_limit,
        35: day(1, 0.5) + day(2, 2.0),
    }
    for expected_score, history in history_by_score.items():
        quality_df = baseline.baseline_quality(
            run_match_history(spark, make_event_reads(), history)
        )
        assert values(quality_df, "baseline_quality_score") == [expected_score]


def test_event_slots_are_empty_without_event_window_reads(spark):
    assert baseline.build_event_slots(
        get_usable_reads(raw(spark, "meter_reads", make_event_reads()[:16]))
    ).isEmpty()


def test_applies_custom_rules(spark):
    reads = make_event_reads()
    reads[-1]["usage_kwh"] = -5.0
    rules = BaselineRules(
        lookback_days=4, baseline_days=2, adjustment_cap=0.0, exclude_errors=True
    )
    meter = compute_baseline_row(spark, reads, make_ten_day_history(), rules)
    assert (meter.total_cbl_kwh, meter.total_actual_kwh) == (8.75, 5.6)


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="baseline_days"):
        BaselineRules(lookback_days=3)


def test_backtest_reports_bias_from_selecting_high_usage_days(spark):
    backtest_df = accuracy.backtest(
        raw(spark, "meter_history", make_ten_day_history() + day(0, 1.45)),
        raw(spark, "dr_events", []),
    )
    [metrics] = values(
        backtest_df, "days_tested", "mean_actual_kwh", "bias_kwh", "rmse_kwh"
    )
    assert metrics == pytest.approx((1, 11.6, 2.0, 2.0))


def test_pre_shuffle_filter_drops_ineligible_history(spark):
    columns = ["utility_account_id", "meter_id", "event_date", "hours"]
    event_hours_df = spark.createDataFrame(
        [("1000000001", "M1", START.date(), 0b1111 << 12)], columns
    )  # 12:00-16:00
    eligible_rows = [*day(1, 1.0), *day(45, 1.0)]
    out_of_range_rows = [
        row for days_before in (-1, 0, 46, 366, 731) for row in day(days_before, 9.0)
    ]
    history = [
        *eligible_rows,
        *out_of_range_rows,
        *day(2, 9.0),
        *day(3, 9.0, start=START.replace(hour=20)),
    ]
    history += [{**row, "meter_id": "never called"} for row in eligible_rows]
    events_df = raw(spark, "dr_events", [dict(event_date="2024-07-18")])
    filtered_df = baseline.filter_lookback_history(
        event_hours_df, raw(spark, "meter_history", history), events_df
    )
    assert sorted(values(filtered_df, "interval_start_local")) == sorted(
        row["interval_start_local"] for row in eligible_rows
    )
