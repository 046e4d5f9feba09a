"""Test that pruning limits how much meter history is opened, scanned and shuffled without changing results."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peakledger.operators import sieve
from peakledger.operators.reach import (
    Season,
    merge_date_ranges,
    prune_history,
    build_history_requirements,
)
from peakledger.plans import baselines, refresh, stages
from peakledger.plans.tables import PERFORMANCE
from peakledger.sources.history import HISTORY_INDEX
from peakledger.sources.raw import RawSources
from peakledger.sources.store import DatasetStore
from tests.support import (
    build_arrow_table,
    collect_by_key,
    sum_plan_metric,
    raw,
    read,
    values,
)
from tests.test_baseline import START, day, make_event_reads

NEXT_YEAR_START = START.replace(year=2025)
BETWEEN_EVENTS = datetime(2025, 1, 15, 14)
LOOKBACK = {date(2024, 7, 19): 8.0, date(2025, 7, 19): 16.0}


def write(folder, source, name, rows):
    path = folder / f"{source}.parquet" / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(source, rows), path)
    return path


def corrupt_file(path):
    """Zero out a file so that reading it as Parquet fails, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def two_seasons(tmp_path):
    """Return an input directory with one event in each of two summers and no meter history."""
    next_year_reads = [
        {**row, "event_id": 2} for row in make_event_reads(start=NEXT_YEAR_START)
    ]
    write(
        tmp_path / "in puts", "meter_reads", "all", make_event_reads() + next_year_reads
    )
    write(tmp_path / "in puts", "dr_events", "none", [])
    return tmp_path / "in puts"


def test_prunes_date_partitions_between_seasons(spark, two_seasons):
    for start, kwh in ((START, 1.0), (NEXT_YEAR_START, 2.0), (BETWEEN_EVENTS, 9.0)):
        partition_dir = f"interval_date={start.date() - timedelta(1)}"
        last_path = write(
            two_seasons,
            "meter_history",
            f"{partition_dir}/reads",
            day(1, kwh, start=start),
        )
    corrupt_file(last_path)
    assert (
        collect_by_key(
            baselines.lookback_days(spark, str(two_seasons)),
            "lookback_date",
            "event_kwh",
        )
        == LOOKBACK
    )


def test_skips_indexed_files_between_seasons_and_reads_new_files(
    spark, two_seasons, tmp_path
):
    input_dir = str(two_seasons)
    store_dir = str(tmp_path / "store")
    write(two_seasons, "meter_history", "summer [1]", day(1, 1.0))
    write(two_seasons, "meter_history", "empty", [])
    write(two_seasons, "meter_history", "replaced", day(2, 9.0, start=BETWEEN_EVENTS))
    winter_path = write(
        two_seasons, "meter_history", "winter", day(1, 9.0, start=BETWEEN_EVENTS)
    )
    read_counts = collect_by_key(
        refresh.index_meter_history(spark, input_dir, store_dir),
        "interval_date",
        "read_count",
    )
    assert read_counts == {
        date(2024, 7, 19): 16,
        date(2025, 1, 13): 16,
        date(2025, 1, 14): 16,
    }

    corrupt_file(winter_path)
    stages.refresh(
        RawSources(spark, input_dir), DatasetStore(spark, store_dir), [PERFORMANCE]
    )
    write(
        two_seasons, "meter_history", "replaced", day(1, 2.0, start=NEXT_YEAR_START) * 2
    )
    assert (
        collect_by_key(
            baselines.lookback_days(spark, input_dir, store_dir),
            "lookback_date",
            "event_kwh",
        )
        == LOOKBACK
    )

    refresh.cbl_performance(spark, input_dir, store_dir)
    refreshed_counts = collect_by_key(
        DatasetStore(spark, store_dir).read(HISTORY_INDEX),
        "interval_date",
        "read_count",
    )
    assert refreshed_counts == {
        date(2024, 7, 19): 16,
        date(2025, 1, 14): 16,
        date(2025, 7, 19): 32,
        None: None,
    }


def test_unrelated_meters_days_and_hours_are_not_shuffled(spark, two_seasons, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def count_shuffled_rows():
        lookback_df = baselines.lookback_days(spark, str(two_seasons))
        assert {
            row.lookback_date: row.event_kwh for row in lookback_df.collect()
        } == LOOKBACK
        return sum_plan_metric(lookback_df, "shuffleRecordsWritten")

    write(
        two_seasons,
        "meter_history",
        "needed",
        day(1, 1.0) + day(1, 2.0, start=NEXT_YEAR_START),
    )
    initial_count = count_shuffled_rows()
    unrelated_rows = [
        {**row, "meter_id": f"other {i}"} for i in range(500) for row in day(1, 9.0)
    ]
    unrelated_rows += day(1, 9.0, start=BETWEEN_EVENTS) + day(
        2, 9.0, start=START.replace(hour=20)
    )
    write(two_seasons, "meter_history", "others", unrelated_rows)
    assert count_shuffled_rows() == initial_count > 0


@pytest.mark.parametrize(
    ("filter_bytes", "most_strays"), [(sieve.MAX_FILTER_BYTES, 0.01), (4096, 0.6)]
)
def test_bloom_filter_keeps_all_matches_and_bounds_false_positives(
    spark, settings, monkeypatch, filter_bytes, most_strays
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(sieve, "MAX_FILTER_BYTES", filter_bytes)
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10, 1).select(F.col("id").cast("int"))
    filtered_df = sieve.prefilter_by_keys(
        df, keys_df, ["id"], wanted_rows=10_000, exact_up_to=0
    )
    ids = [row.id for row in filtered_df.collect()]
    assert len(ids) == len(set(ids)) and set(ids) >= set(range(0, 100_000, 10))
    assert len(ids) - 10_000 < most_strays * 90_000
    assert (
        sum_plan_metric(filtered_df, "shuffleRecordsWritten")
        <= min(20_000, filter_bytes) / 256 + 1
    )


@examples(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 5), st.integers(1, 7)), max_size=12
    ),
    st.integers(1, 5),
)
def test_merged_ranges_cover_all_requirements_and_skip_largest_gaps(
    requirements, max_ranges
):
    spans = [
        Season(first, first + length, hours) for first, length, hours in requirements
    ]
    seasons = merge_date_ranges(spans, max_ranges)
    hours_by_day = {
        day: season.hours
        for season in seasons
        for day in range(season.first, season.last + 1)
    }
    required_days = sorted(
        {day for span in spans for day in range(span.first, span.last + 1)}
    )
    gaps = sorted(
        (
            later - earlier - 1
            for earlier, later in zip(required_days, required_days[1:])
        ),
        reverse=True,
    )
    assert len(seasons) <= max_ranges
    assert all(
        hours_by_day[day] & span.hours == span.hours
        for span in spans
        for day in range(span.first, span.last + 1)
    )
    assert len(hours_by_day) == len(required_days) + sum(gaps[max_ranges - 1 :])


def test_pruning_keeps_required_reads_for_sparse_ranges_crossing_midnight(spark):
    start_times = [datetime(2001, 1, 1, 23, 30) + timedelta(90 * i) for i in range(100)]
    spans_df = raw(
        spark,
        "meter_history",
        [read(None, 1.0, interval_start_local=start) for start in start_times],
    )
    times = [
        start + timedelta(hours=hours) for start in start_times for hours in (0, 1, 12)
    ]
    history_df = raw(
        spark,
        "meter_history",
        [read(None, 1.0, interval_start_local=time) for time in times],
    )
    start_col = F.col("interval_start_local")
    pruned_df = prune_history(
        history_df,
        build_history_requirements(
            spans_df, start_col, start_col + F.expr("INTERVAL 1 HOUR")
        ),
    )
    assert sorted(values(pruned_df, "interval_start_local")) == [
        time for time in times if time.hour != 11
    ]
