"""Load reduction measured against a matched control meter not called that day, as a cross-check on the baselines.

Energy is stored in whole millionths of a kWh, so floating-point error cannot affect equality or ties between controls.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null
from peakledger.functions.dates import minute_interval, wall_clock
from peakledger.functions.numbers import is_valid_usage, round_half_up
from peakledger.metering import (
    ACCOUNT_COL,
    METER_KEYS,
    METER_EVENT_KEYS,
    SLOT_MINUTES,
    SLOTS_PER_HOUR,
)
from peakledger.operators.keyed import salted_join
from peakledger.operators.reach import prune_history, build_history_requirements
from peakledger.sources.history import History
from peakledger.sources.scratch import materialize

_LOAD_SCALE = 1e6
# Bucket width for the control search, in millionths of a kWh. It bounds the number of distinct loads per bucket.
_LOAD_BUCKET_WIDTH = 250_000


def _assign_meter_roles(
    raw_reads: DataFrame, events: DataFrame, event_starts: DataFrame
) -> DataFrame:
    """Pair each meter with the events in its markets for which it is called (``is_called``) or a control candidate."""
    calendar = F.broadcast(events.select("event_id", "iso_market", "event_date"))
    calls = (
        raw_reads.filter(all_not_null(*METER_KEYS))
        .select(*METER_EVENT_KEYS)
        .distinct()
        .join(calendar, "event_id")
    )
    meters = calls.groupBy(*METER_KEYS).agg(
        *(F.collect_set(name).alias(f"{name}s") for name in calendar.columns)
    )
    return (
        meters.withColumn("iso_market", F.explode("iso_markets"))
        .join(F.broadcast(event_starts), "iso_market")
        .withColumn("is_called", F.array_contains("event_ids", F.col("event_id")))
        .filter(
            F.col("is_called") | ~F.array_contains("event_dates", F.col("event_date"))
        )
        .select(*METER_EVENT_KEYS, "is_called", "start")
    )


def event_window_loads(
    raw_reads: DataFrame, history: History, events: DataFrame, hours: int = 2
) -> DataFrame:
    """Return energy ``before`` and ``during`` each event, over ``hours`` each, per called meter or control candidate.

    A control candidate was called in the event's market at some point, but in no market on the event date.
    Meters missing a valid read for any 15-minute slot and events with an unparseable start time are excluded.
    """
    start = wall_clock(
        F.concat("event_date", F.lit(" "), "event_start_time", F.lit(":00"))
    ).alias("start")
    event_starts = events.select("event_id", "iso_market", "event_date", start).filter(
        F.isnotnull("start")
    )
    offsets = range(-hours * SLOTS_PER_HOUR, hours * SLOTS_PER_HOUR)

    def get_slot_start(offset: Column | int) -> Column:
        return F.col("start") + minute_interval(offset * SLOT_MINUTES)

    def sum_energy(window_offsets: range) -> Column:
        means = (
            F.avg(F.when(F.col("step") == offset, F.col("usage_kwh")))
            for offset in window_offsets
        )
        return reduce(
            operator.add,
            (F.rint(round_half_up(mean, 6) * _LOAD_SCALE) for mean in means),
        )

    roles = materialize(
        _assign_meter_roles(raw_reads, events, event_starts), "meter-roles"
    )
    event_slots = event_starts.withColumn(
        "step", F.explode(F.sequence(F.lit(offsets[0]), F.lit(offsets[-1])))
    )
    return (
        prune_history(
            history,
            build_history_requirements(
                roles, get_slot_start(offsets[0]), get_slot_start(offsets[-1])
            ),
        )
        .filter(is_valid_usage("usage_kwh"))
        .join(
            F.broadcast(event_slots),
            F.col("interval_start_local") == get_slot_start(F.col("step")),
        )
        .groupBy(*METER_EVENT_KEYS)
        .agg(
            sum_energy(range(offsets.start, 0)).alias("before"),
            sum_energy(range(offsets.stop)).alias("during"),
        )
        .filter(all_not_null("before", "during"))
        .join(roles.drop("start"), list(METER_EVENT_KEYS))
    )


def find_nearest_controls(loads: DataFrame) -> DataFrame:
    """Find the nearest ``control`` per event and distinct ``before`` load, breaking ties by account and meter ID.

    The nearest control is the closer of the load's two neighbors in sort order, which avoids a cross join of meters.
    Neighbors are found within each load bucket, and only each bucket's minimum and maximum controls are shuffled to a
    single partition per event.
    """
    control = F.min(
        F.when(~F.col("is_called"), F.struct("before", *METER_KEYS, "during"))
    ).alias("control")
    distinct_loads = (
        loads.groupBy("event_id", "before")
        .agg(control)
        .withColumn("band", F.rint(F.col("before") / _LOAD_BUCKET_WIDTH))
    )

    preceding_rows = (Window.unboundedPreceding, -1)
    event_window = Window.partitionBy("event_id")
    bucket_window = Window.partitionBy("event_id", "band")
    bucket_neighbors = (
        distinct_loads.groupBy("event_id", "band")
        .agg(F.min("control").alias("lowest"), F.max("control").alias("highest"))
        .select(
            "event_id",
            "band",
            F.max("highest")
            .over(event_window.orderBy("band").rowsBetween(*preceding_rows))
            .alias("below_band"),
            F.min("lowest")
            .over(event_window.orderBy(F.desc("band")).rowsBetween(*preceding_rows))
            .alias("above_band"),
        )
    )
    neighbors = {
        "below": F.coalesce(
            F.max("control").over(bucket_window.orderBy("before")), "below_band"
        ),
        "above": F.coalesce(
            F.min("control").over(bucket_window.orderBy(F.desc("before"))), "above_band"
        ),
    }

    def with_distance(side: str) -> Column:
        distance = F.abs(F.col(f"{side}.before") - F.col("before")).alias("distance")
        fields = (
            F.col(side)[name].alias(name) for name in (*METER_KEYS, "before", "during")
        )
        return F.when(F.isnotnull(side), F.struct(distance, *fields))

    nearest = F.least(*map(with_distance, neighbors)).alias("control")
    return (
        distinct_loads.join(bucket_neighbors, ["event_id", "band"])
        .withColumns(neighbors)
        .select("event_id", "before", nearest)
    )


def control_group_impact(
    raw_reads: DataFrame, history: History, events: DataFrame, hours: int = 2
) -> DataFrame:
    """Compute the difference-in-differences load reduction per event and called meter against its nearest control.

    Controls are matched on pre-event load, with replacement. If an event has no controls, the control columns and the
    reduction are null.
    """
    loads = materialize(
        event_window_loads(raw_reads, history, events, hours), "window-loads"
    )
    called_loads = loads.filter(F.col("is_called"))
    # Salt the join: every idle meter has zero load, which makes zero a hot key.
    matched = salted_join(
        called_loads,
        find_nearest_controls(loads),
        ["event_id", "before"],
        spread_by=METER_KEYS,
    )
    reduction = (
        F.col("control.during")
        - F.col("control.before")
        - (F.col("during") - F.col("before"))
    )
    return matched.select(
        "event_id",
        *METER_KEYS,
        (F.col("before") / _LOAD_SCALE).alias("pre_kwh"),
        (F.col("during") / _LOAD_SCALE).alias("event_kwh"),
        F.col("control")[ACCOUNT_COL].alias("control_account_id"),
        F.col("control.meter_id").alias("control_meter_id"),
        (F.col("control.before") / _LOAD_SCALE).alias("control_pre_kwh"),
        (F.col("control.during") / _LOAD_SCALE).alias("control_event_kwh"),
        (reduction / _LOAD_SCALE / hours).alias("reduction_kw"),
    )
