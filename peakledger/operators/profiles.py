"""Aggregation of the meter history into daily profiles for baseline lookups.

The history is by far the largest table. Before the shuffle, each task pre-aggregates it into six-hour *blocks*
with a sum and a count per 15-minute slot. This step also collapses any number of duplicate reads.
A *profile* holds one day's blocks, and a slot is addressed by its block and its position in that block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null, null_to_false
from peakledger.functions.dates import minute_of_day
from peakledger.functions.numbers import is_valid_usage
from peakledger.metering import METER_KEYS, SLOT_MINUTES
from peakledger.operators.reads import is_estimated

# Larger blocks repeat the meter keys less often, but much larger ones exceed Spark's codegen field limit.
SLOTS_PER_BLOCK = 24


def filter_valid_history(history: DataFrame) -> DataFrame:
    """Keep rows with meter keys, a timestamp and valid usage, and derive ``day`` and ``minute`` from the timestamp."""
    local_ts = F.col("interval_start_local")
    valid_history = history.filter(
        all_not_null(*METER_KEYS, local_ts) & is_valid_usage("usage_kwh")
    )
    return valid_history.withColumns(
        {"day": local_ts.cast("date"), "minute": minute_of_day(local_ts)}
    )


def locate_slot(minute: Column) -> list[Column]:
    """Map a minute of the day to its ``block`` (keyed by start minute) and its ``position`` in that block."""
    position = (minute / SLOT_MINUTES).cast("int") % SLOTS_PER_BLOCK
    return [
        (minute - position * SLOT_MINUTES).alias("block"),
        position.alias("position"),
    ]


def build_daily_profiles(valid_history: DataFrame) -> DataFrame:
    """Build two maps keyed by block for each meter and day: mean ``kwh`` per position and an ``estimated`` bitmask."""
    positions = range(SLOTS_PER_BLOCK)
    # With FILTER, a row updates only its own position. The counts are nearly identical and compress well when adjacent.
    slot_aggs = [
        F.expr(f"{agg_name}(usage_kwh) FILTER (WHERE position = {index})").alias(
            f"{agg_name}_{index}"
        )
        for agg_name in ("sum", "count")
        for index in positions
    ]
    estimated_mask = F.bit_or(
        F.when(
            is_estimated(), F.call_function("shiftleft", F.lit(1), F.col("position"))
        )
    )
    blocks = (
        valid_history.select("*", *locate_slot(F.col("minute")))
        .groupBy(*METER_KEYS, "day", "block")
        .agg(*slot_aggs, estimated_mask.alias("estimated"))
        .repartition(*METER_KEYS)
        .withColumn(
            "kwh",
            F.array(
                *(F.try_divide(f"sum_{index}", f"count_{index}") for index in positions)
            ),
        )
    )

    def collect_by_block(name: str) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(F.isnotnull(name), F.struct("block", name)))
        ).alias(name)

    return blocks.groupBy(*METER_KEYS, "day").agg(
        collect_by_block("kwh"), collect_by_block("estimated")
    )


def group_profiles_by_year(profiles: DataFrame, lookback_days: int) -> DataFrame:
    """Collect, per meter and year, the ``days`` within ``lookback_days`` before any day of that year, latest first.

    Grouping by year keeps the array size bounded as the history grows.
    """
    target_years = F.sequence(
        F.year(F.date_add("day", 1)), F.year(F.date_add("day", lookback_days))
    )
    days = F.collect_list(F.struct("day", "kwh", "estimated"))
    latest_first = F.array_sort(
        days, lambda left, right: F.datediff(right["day"], left["day"])
    )
    return (
        profiles.withColumn("year", F.explode(target_years))
        .groupBy(*METER_KEYS, "year")
        .agg(latest_first.alias("days"))
    )


def kwh_at(profile: Column, slot: Column) -> Column:
    """Return the profile's usage at the slot's block and position, or null if there is none."""
    return F.get(profile["kwh"][slot["block"]], slot["position"])


def any_estimated(profile: Column, slots: Column) -> Column:
    """Return whether the profile has an estimated read in any of the slots.

    Most profiles have no estimated reads, so that case is checked first.
    """
    masks = profile["estimated"]
    has_estimated_slot = F.exists(
        slots, lambda slot: F.bit_get(masks[slot["block"]], slot["position"]) == 1
    )
    return null_to_false((F.size(masks) > 0) & has_estimated_slot)
