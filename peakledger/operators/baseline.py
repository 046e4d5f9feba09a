"""Customer baseline load: a meter's expected usage during an event, estimated from its own recent history.

The method is "high 5 of 10": of the ten most recent complete non-event days, the five with the highest usage
in the event window are averaged per slot.

History is pruned to the days, hours and meters that the events need, then joined to the event reads once, on account
and meter. Every later step up to :func:`peakledger.operators.performance.compute_meter_performance` reuses that
partitioning, which avoids skew by distributing a large account, such as a landlord's, by meter.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null, null_to_false, null_to_zero
from peakledger.functions.dates import (
    minute_of_day,
    minute_interval,
    slot_label,
    slot_minute,
)
from peakledger.functions.numbers import denoised, round_half_up
from peakledger.metering import ACCOUNT_COL, METER_KEYS, METER_EVENT_KEYS, SLOT_MINUTES
from peakledger.operators import profiles
from peakledger.operators.crm import exclude_event_days
from peakledger.operators.keyed import HotKeys
from peakledger.operators.reach import hour_mask, prune_history
from peakledger.sources.history import History
from peakledger.sources.scratch import materialize

MORNING, EVENT = "morning", "event"

# Points deducted for each quality flag from a baseline's maximum score of 100.
QUALITY_PENALTIES = {
    "insufficient_baseline_days": 35,
    "high_variance_baseline": 30,
    "estimated_reads_in_baseline": 20,
}


@dataclass(frozen=True)
class BaselineRules:
    """Parameters of the baseline method."""

    lookback_days: int = 10
    """Number of most recent complete non-event days to consider."""
    baseline_days: int = 5
    """Number of highest-usage lookback days to average."""
    search_days: int = 45
    """Number of days before the event to search, at most a year."""
    morning_hours: int = 2
    """Number of hours before the event whose usage scales the baseline."""
    adjustment_cap: float = 0.2
    """Maximum morning adjustment, as a fraction of the baseline."""
    response_kw: float = 0.1
    """Mean reduction above which a meter counts as having responded."""
    variance_limit: float = 0.3
    """Coefficient of variation above which the lookback days are flagged as high variance."""
    event_hours: float = 2.0
    """Event duration used to convert energy to power."""
    exclude_errors: bool = False
    """Whether to exclude negative reads on the event day."""

    def __post_init__(self) -> None:
        if not 1 <= self.baseline_days <= self.lookback_days <= self.search_days <= 365:
            raise ValueError(
                "Expected 1 <= baseline_days <= lookback_days <= search_days <= 365"
            )


HIGH_5_OF_10 = BaselineRules()


def build_event_slots(
    reads: DataFrame,
    rules: BaselineRules = HIGH_5_OF_10,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return mean actual usage per meter, event and observed slot in the event and morning windows.

    The event window runs from the meter's first flagged read to the end of its last. A meter event with no flagged
    reads produces no rows.

    Reads are shuffled once, by meter. Only reads with a hot key, such as a placeholder meter, are pre-aggregated by
    timestamp. Hot keys are detected from ``reads`` unless ``hot_keys`` is provided.
    """
    valid_reads = reads.filter(all_not_null(*METER_EVENT_KEYS, "local_ts"))
    if rules.exclude_errors:
        valid_reads = valid_reads.filter(~F.col("is_error"))
    hot_keys = hot_keys or HotKeys.of(valid_reads, *METER_KEYS)
    group_keys = (*METER_EVENT_KEYS, "local_ts", "is_event_window")
    kwh = F.col("usage_kwh")
    usage = valid_reads.select(
        *group_keys, kwh.alias("kwh"), kwh.isNotNull().cast("bigint").alias("reads")
    )
    if hot_keys.lanes:
        is_hot = hot_keys.is_hot(usage)
        hot_totals = (
            usage.filter(is_hot)
            .groupBy(*group_keys)
            .agg(F.sum("kwh").alias("kwh"), F.sum("reads").alias("reads"))
        )
        usage = usage.filter(~is_hot).unionByName(hot_totals)

    ts = F.col("local_ts")
    event_flag = F.col("is_event_window")
    meter_event_window = Window.partitionBy(*METER_EVENT_KEYS)
    bounds = {
        "event_date": F.min(ts).over(meter_event_window).cast("date"),
        "event_start": F.min(F.when(event_flag == 1, ts)).over(meter_event_window),
        "event_end": F.max(F.when(event_flag == 1, ts)).over(meter_event_window)
        + minute_interval(SLOT_MINUTES),
    }
    start = F.col("event_start")
    is_morning = (
        (event_flag == 0)
        & (ts >= start - minute_interval(rules.morning_hours * 60))
        & (ts < start)
    )
    return (
        usage.repartition(*METER_KEYS)
        .withColumns(bounds)
        .filter((event_flag == 1) | is_morning)
        .withColumns(
            {
                "phase": F.when(event_flag == 1, EVENT).otherwise(MORNING),
                "slot": slot_label(minute_of_day(ts)),
            }
        )
        .groupBy(*METER_EVENT_KEYS, "phase", "slot", *bounds)
        .agg(F.try_divide(F.sum("kwh"), F.sum("reads")).alias("actual_kwh"))
    )


def _select_lookback_days(rules: BaselineRules) -> Column:
    """Select the most recent ``days`` before ``event_date`` that cover ``event_phase``, sorted by usage descending."""

    def is_in_search_window(day: Column) -> Column:
        return F.datediff("event_date", day["day"]).between(1, rules.search_days)

    def with_total(day: Column) -> Column:
        """Pair a day with its total usage over the event slots, which is null if any slot is missing."""
        total = F.aggregate(
            "event_phase",
            F.lit(0.0),
            lambda acc, slot: acc + profiles.kwh_at(day, slot),
        )
        return F.struct(day.alias("profile"), total.alias("total"))

    def to_lookback_struct(candidate: Column) -> Column:
        day = candidate["profile"]
        total = candidate["total"]
        return F.struct(
            F.struct(round_half_up(total, 6), day["day"]).alias("rank"),
            day["day"].alias("lookback_date"),
            total.alias("event_kwh"),
            profiles.any_estimated(day, F.col("slots")).alias("has_estimated"),
            day["kwh"].alias("kwh"),
        )

    candidates = F.transform(
        F.filter(F.coalesce("days", F.array()), is_in_search_window), with_total
    )
    latest = F.slice(
        F.filter(candidates, lambda candidate: candidate["total"].isNotNull()),
        1,
        rules.lookback_days,
    )
    return F.array_sort(
        F.transform(latest, to_lookback_struct),
        lambda a, b: F.when(a["rank"] > b["rank"], -1).otherwise(1),
    )


def filter_lookback_history(
    meter_events: DataFrame,
    history: History,
    events: DataFrame,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Return valid history on non-event days, pruned by each meter event's ``event_date`` and ``hours``.

    Date ranges come from the meter events rather than the event calendar, which may be missing an event.
    """
    first_day = F.date_sub("event_date", rules.search_days)
    last_day = F.date_sub("event_date", 1)
    requirements = meter_events.select(
        *METER_KEYS, first_day.alias("first_day"), last_day.alias("last_day"), "hours"
    )
    return exclude_event_days(
        profiles.filter_valid_history(prune_history(history, requirements)), events
    )


def join_lookback_history(
    slots: DataFrame,
    history: History,
    events: DataFrame,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Return one row per meter event in ``slots``, with arrays of its ``slots`` and ``lookback`` days.

    The result is the input to the functions below. A meter without valid history has an empty lookback. Triggers Spark
    jobs: the meter events are materialized to scratch storage because they determine how much history is read.
    """
    minute = slot_minute("slot")
    indexed_slots = slots.select(
        "*", *profiles.locate_slot(minute), hour_mask(minute / 60).alias("hour")
    )
    fields = ("phase", "slot", "actual_kwh", "block", "position")
    per_event = indexed_slots.groupBy(*METER_EVENT_KEYS, "event_date").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("slots"),
        F.bit_or("hour").alias("hours"),
    )
    # Store slots as one array per field. All but usage repeat across an event's meters, so they compress well.
    field_arrays = {name: F.col("slots")[name] for name in fields}
    event_slots = F.filter("slots", lambda slot: slot["phase"] == EVENT)
    event_phase = F.transform(
        event_slots, lambda slot: slot.dropFields("phase", "slot", "actual_kwh")
    )
    per_event = per_event.withColumns(
        {**field_arrays, "event_phase": event_phase}
    ).drop("slots")
    meter_events = materialize(
        per_event.sortWithinPartitions("event_id"), "meter-events"
    )

    daily_profiles = profiles.build_daily_profiles(
        filter_lookback_history(meter_events, history, events, rules)
    )
    yearly_profiles = profiles.group_profiles_by_year(
        daily_profiles, rules.search_days
    ).toDF("account", "meter", "year", "days")

    # Compare years by subtraction: a third equi-join key would force another shuffle on both sides.
    join_condition = [
        F.col(ACCOUNT_COL) == F.col("account"),
        F.col("meter_id") == F.col("meter"),
        F.year("event_date") - F.col("year") == 0,
    ]
    joined = meter_events.join(yearly_profiles.hint("merge"), join_condition, "left")
    joined = joined.withColumn("slots", F.arrays_zip(*fields))
    return joined.select(
        *METER_EVENT_KEYS,
        "event_date",
        "slots",
        _select_lookback_days(rules).alias("lookback"),
    )


def lookback_days(
    meter_events: DataFrame, rules: BaselineRules = HIGH_5_OF_10
) -> DataFrame:
    """Return one row per meter event and lookback day, flagging the days ``selected`` for the baseline."""
    # posexplode_outer keeps Spark from evaluating the array a second time just to check that it is non-empty.
    days = meter_events.select(
        *METER_EVENT_KEYS, F.posexplode_outer("lookback").alias("rank", "day")
    )
    return days.filter(F.isnotnull("rank")).select(
        *METER_EVENT_KEYS,
        "day.lookback_date",
        "day.event_kwh",
        "day.has_estimated",
        (F.col("rank") < rules.baseline_days).alias("selected"),
    )


def compute_slot_baseline(
    meter_events: DataFrame,
    rules: BaselineRules = HIGH_5_OF_10,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Average the selected days' usage per meter event and slot, keeping actual usage and the ``carry`` columns."""
    slots = meter_events.withColumn("observed", F.explode("slots"))
    values = [
        profiles.kwh_at(F.get("lookback", rank), F.col("observed"))
        for rank in range(rules.baseline_days)
    ]
    days_used = sum(value.isNotNull().cast("bigint") for value in values)
    return slots.select(
        *METER_EVENT_KEYS,
        "observed.phase",
        "observed.slot",
        days_used.alias("days_used"),
        F.try_divide(sum(null_to_zero(value) for value in values), days_used).alias(
            "baseline_kwh"
        ),
        "observed.actual_kwh",
        *carry,
    )


def with_quality(
    meter_events: DataFrame, rules: BaselineRules = HIGH_5_OF_10
) -> DataFrame:
    """Add the lookback day count, baseline quality flags and quality score to each meter event."""
    totals = F.col("lookback.event_kwh")
    day_count = F.size("lookback")
    mean = F.col("mean_kwh")
    sum_squares = F.aggregate(
        totals, F.lit(0.0), lambda acc, kwh: acc + (kwh - mean) * (kwh - mean)
    )
    variation = F.when(
        (day_count > 1) & (mean > 0),
        F.try_divide(F.sqrt(F.try_divide(sum_squares, day_count - 1)), mean),
    )
    flags = {
        "insufficient_baseline_days": day_count < rules.baseline_days,
        "high_variance_baseline": null_to_false(
            denoised(variation) > rules.variance_limit
        ),
        "estimated_reads_in_baseline": F.array_contains("lookback.has_estimated", True),
    }
    penalty = sum(
        F.col(flag).cast("int") * points for flag, points in QUALITY_PENALTIES.items()
    )
    return (
        meter_events.withColumn(
            "mean_kwh",
            F.try_divide(
                F.aggregate(totals, F.lit(0.0), lambda a, b: a + b), day_count
            ),
        )
        .withColumns({"day_count": day_count.cast("bigint"), **flags})
        .withColumn("baseline_quality_score", 100 - penalty)
        .drop("mean_kwh")
    )


def baseline_quality(
    meter_events: DataFrame, rules: BaselineRules = HIGH_5_OF_10
) -> DataFrame:
    """Return baseline quality metrics per meter event, computed over all lookback days, selected or not."""
    scored = with_quality(meter_events, rules)
    return scored.select(
        *METER_EVENT_KEYS, "day_count", *QUALITY_PENALTIES, "baseline_quality_score"
    )
