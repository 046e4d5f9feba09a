"""Hand-calculated test cases for jobs that compare one source against another. All meters and notes are synthetic."""

import random
from datetime import datetime, timedelta

import pytest

from peakledger.operators import controls, feeds, notes
from peakledger.operators.note_model import NoteModel
from peakledger.plans import links
from peakledger.sources.raw import RawSources
from tests.support import collect_by_key, raw, read, values
from tests.test_baseline import READ_INTERVAL, START, day


def test_called_meter_is_compared_with_nearest_control_not_called_that_day(spark):
    events = [
        dict(
            event_id=1,
            iso_market="LAKE",
            event_date="2024-07-20",
            event_start_time="14:00",
        ),
        dict(
            event_id=2,
            iso_market="LAKE",
            event_date="2024-07-01",
            event_start_time="soon",
        ),
        dict(
            event_id=3,
            iso_market="TIDE",
            event_date="2024-07-20",
            event_start_time="14:00",
        ),
        dict(
            event_id=4,
            iso_market="MESA",
            event_date="2024-07-02",
            event_start_time="14:00",
        ),
    ]
    # Per meter: the events it was called for, and its kWh per 15-minute interval before and during the first event.
    meters = {
        "called": ([1], 1.0, 0.5),
        "lower": ([2], 0.9, 1.1),
        "higher": ([2], 1.1, 1.2),
        "busy elsewhere": ([2, 3], 1.0, 1.0),
        "other market": ([4], 1.0, 1.0),
        "never called": ([], 1.0, 1.0),
        "incomplete": ([2], 1.0, 1.0),
    }
    reads = [
        read(None, None, meter_id=meter, event_id=event_id)
        for meter, (event_ids, *_) in meters.items()
        for event_id in event_ids
    ]
    history = [
        {**row, "meter_id": meter}
        for meter, (_, before, during) in meters.items()
        for row in day(0, during, before)
    ]
    history[-1]["usage_kwh"] = -1.0
    tables = (
        raw(spark, "meter_reads", reads),
        raw(spark, "meter_history", history),
        raw(spark, "dr_events", events),
    )
    impact_df = controls.control_group_impact(*tables)
    assert collect_by_key(
        impact_df,
        "meter_id",
        "event_id",
        "pre_kwh",
        "control_meter_id",
        "control_pre_kwh",
        "reduction_kw",
    ) == {
        "called": (1, 8.0, "higher", 8.8, 2.4),
        "busy elsewhere": (3, 8.0, None, None, None),
    }


def test_nearest_controls_match_brute_force_search(spark):
    rng = random.Random(0)
    loads = [
        (
            rng.randrange(3),
            rng.choice("ab"),
            f"M{i}",
            rng.random() < 0.8,
            rng.randrange(80) * 50_000.0,
            0.0,
        )
        for i in range(600)
    ]
    columns = [
        "event_id",
        "utility_account_id",
        "meter_id",
        "is_called",
        "before",
        "during",
    ]
    result_df = controls.find_nearest_controls(spark.createDataFrame(loads, columns))
    candidates = [
        (event, account, meter, before)
        for event, account, meter, is_called, before, _ in loads
        if not is_called
    ]
    assert set(values(result_df, "event_id", "before", "control.meter_id")) == {
        (
            event,
            before,
            min(
                (abs(load - before), *meter_key)
                for control_event, *meter_key, load in candidates
                if control_event == event
            )[2],
        )
        for event, _, _, _, before, _ in loads
    }


def test_feed_reconciliation_counts_each_timestamp_in_range_once(spark):
    times = [START + step * READ_INTERVAL for step in range(6)]
    correction = dict(received_at=datetime(2024, 8, 1))
    reads = [read(time, kwh) for time, kwh in zip(times, [9.0, 1.0, -1.0, 1.0])]
    reads += [
        read(times[0], 1.0, **correction),
        read(times[5], None),
        read(times[0], None, meter_id="silent"),
    ]
    history_usage = [
        (times[0], 1.0),
        (times[0], 1.002),
        (times[1], 1.002),
        (times[2], -1.0),
        (times[3], float("nan")),
    ]
    history_usage += [
        (times[4], 1.0),
        (times[5], 1.0),
        (times[5] + timedelta(seconds=1), 1.0),
        (times[0] - READ_INTERVAL, 1.0),
    ]
    history = [
        read(None, kwh, interval_start_local=time) for time, kwh in history_usage
    ]
    result_df = feeds.reconcile_feeds(
        raw(spark, "meter_reads", reads), raw(spark, "meter_history", history)
    )
    assert collect_by_key(result_df, "meter_id", *result_df.columns[3:]) == {
        "M1": (2, 1, 1, 2, 1.0, pytest.approx(1.003)),
        "silent": (0, 0, 0, 0, None, None),
    }


def test_note_model_generalizes_to_later_reviews(spark, sample_dir):
    scores = {
        row[:2]: row for row in links.note_claim_accuracy(spark, sample_dir).collect()
    }
    print(*scores.values(), sep="\n")
    for claim in ("in", "out"):
        model_scores = scores["model", claim]
        phrase_scores = scores["phrases", claim]
        assert model_scores.precision >= 0.8 and model_scores.recall >= 0.8
        assert model_scores.recall > phrase_scores.recall


def test_note_model_identifies_sentence_subject_and_uses_last_claim(spark, sample_dir):
    cases = [
        ("active", "Asked us to take them off the program.", "inactive"),
        ("active", "Call got disconnected.", None),
        ("active", "Neighbour opted out.", None),
        ("active", "Was offline for an hour, fine now.", None),
        ("opted_out", "Customer left the program.", None),
        (
            "opted_out",
            "Customer left the program. "
            + "Dog in the yard.\n" * 500
            + "Customer rejoined.",
            "active",
        ),
        ("pending", "", None),
        ("pending", None, None),
    ]
    model = NoteModel.learn(RawSources(spark, sample_dir).read("reviewed_notes"))
    rows = [
        dict(enrollment_id=i, status=status, notes=text)
        for i, (status, text, _) in enumerate(cases)
    ]
    conflicts_df = notes.find_note_status_conflicts(
        raw(spark, "crm_enrollments", rows), model.judge
    )
    expected = {
        i: implied_status
        for i, (_, _, implied_status) in enumerate(cases)
        if implied_status
    }
    assert collect_by_key(conflicts_df, "enrollment_id", "implied_status") == expected


def test_training_returns_none_when_a_claim_label_has_no_examples(spark):
    reviews = [
        dict(review_id=1, notes="Left.", claim="out"),
        dict(review_id=2, notes=None, claim="in"),
    ]
    assert NoteModel.learn(raw(spark, "reviewed_notes", reviews)) is None
