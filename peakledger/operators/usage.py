"""Simple baseline method, which compares an account's load in the hours before an event with its load during it.

Only the event files are required. See :mod:`peakledger.operators.baseline` for the history-based method.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null, null_to_zero
from peakledger.functions.numbers import exact_sum
from peakledger.metering import ACCOUNT_COL, ACCOUNT_EVENT_KEYS, SLOTS_PER_HOUR


def aggregate_load_by_period(reads: DataFrame) -> DataFrame:
    """Aggregate baseline and event period kWh and mean kW per meter by account and event, excluding error reads.

    A read with null usage still counts as a 15-minute interval. A period with no usage values has null kWh and kW.
    """
    agg_exprs = []
    for period, flag in (("baseline", 0), ("event", 1)):
        is_in_period = F.col("is_event_window") == flag
        kwh = exact_sum(F.when(is_in_period, F.col("usage_kwh")))
        read_count = F.count_if(is_in_period)
        kw = F.try_divide(kwh * SLOTS_PER_HOUR, read_count)
        agg_exprs += [
            read_count.alias(f"{period}_rows"),
            kwh.alias(f"{period}_kwh"),
            kw.alias(f"{period}_kw"),
        ]
    return (
        reads.filter(~F.col("is_error") & all_not_null(*ACCOUNT_EVENT_KEYS))
        .groupBy(*ACCOUNT_EVENT_KEYS)
        .agg(*agg_exprs)
    )


def event_usage(reads: DataFrame) -> DataFrame:
    """Compute baseline and event period energy, mean load and the load reduction per account and event.

    Missing usage counts as zero.
    """
    baseline_kw = F.when(F.col("baseline_rows") > 0, null_to_zero("baseline_kw"))
    event_kw = F.when(F.col("event_rows") > 0, null_to_zero("event_kw"))
    return aggregate_load_by_period(reads).select(
        *ACCOUNT_EVENT_KEYS,
        null_to_zero("baseline_kwh").alias("baseline_usage_kwh"),
        null_to_zero("event_kwh").alias("event_usage_kwh"),
        baseline_kw.alias("baseline_kw"),
        event_kw.alias("event_kw"),
        (baseline_kw - event_kw).alias("kw_reduced"),
    )


def participation_aggs() -> list[Column]:
    """Return aggregate expressions over an account's event usage. Any valid read counts as participation."""
    return [
        F.count("*").alias("events_participated"),
        F.avg("kw_reduced").alias("avg_kw_reduced_per_event"),
    ]


def aggregate_account_usage(usage: DataFrame) -> DataFrame:
    """Aggregate participation, mean reduction and energy totals per account across events."""
    return usage.groupBy(ACCOUNT_COL).agg(
        *participation_aggs(),
        exact_sum("event_usage_kwh").alias("total_event_usage_kwh"),
        exact_sum("baseline_usage_kwh").alias("total_baseline_usage_kwh"),
    )
