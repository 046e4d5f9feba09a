"""Load reduction measured against the customer baseline, per slot, per meter and per event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakledger.functions.columns import null_to_false, null_to_zero
from peakledger.functions.numbers import (
    denoised,
    exact_mean,
    exact_sum,
    percent,
    round_half_up,
)
from peakledger.metering import (
    ACCOUNT_COL,
    METER_KEYS,
    METER_EVENT_KEYS,
    SLOTS_PER_HOUR,
)
from peakledger.operators.baseline import (
    EVENT,
    HIGH_5_OF_10,
    MORNING,
    QUALITY_PENALTIES,
    BaselineRules,
    compute_slot_baseline,
    with_quality,
)
from peakledger.operators.keyed import lookup_join

# Event-level metrics that are denormalized onto each meter's row.
EVENT_TOTAL_COLUMNS = (
    "total_mw_delivered",
    "participation_rate_pct",
    "avg_performance_pct",
    "customers_with_bad_baseline",
    "mw_called",
    "mw_delivered_iso",
)


def _morning_sum(kwh_col: str) -> Column:
    return F.sum(F.when(F.col("phase") == MORNING, F.col(kwh_col)))


def _adjustment_factor(rules: BaselineRules) -> Column:
    actual = F.col("actual_morning_kwh")
    baseline = F.col("baseline_morning_kwh")
    min_factor = F.lit(1 - rules.adjustment_cap)
    max_factor = F.lit(1 + rules.adjustment_cap)
    return F.when(
        baseline > 0,
        F.least(F.greatest(F.try_divide(actual, baseline), min_factor), max_factor),
    ).otherwise(1.0)


def morning_adjustment(
    slot_baselines: DataFrame, rules: BaselineRules = HIGH_5_OF_10
) -> DataFrame:
    """Compute the adjustment factor per meter and event: the capped ratio of actual to baseline morning usage."""
    morning_totals = slot_baselines.groupBy(*METER_EVENT_KEYS).agg(
        null_to_zero(_morning_sum("actual_kwh")).alias("actual_morning_kwh"),
        null_to_zero(_morning_sum("baseline_kwh")).alias("baseline_morning_kwh"),
    )
    return morning_totals.withColumn("adjustment_factor", _adjustment_factor(rules))


def compute_slot_reduction(
    slot_baselines: DataFrame,
    rules: BaselineRules = HIGH_5_OF_10,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute the adjusted baseline, actual usage and reduction for each event slot that has a read.

    Values are rounded to 4 decimal places only in the final step.
    """
    meter_event_window = Window.partitionBy(*METER_EVENT_KEYS)
    adjusted = slot_baselines.withColumns(
        {
            "actual_morning_kwh": null_to_zero(
                _morning_sum("actual_kwh").over(meter_event_window)
            ),
            "baseline_morning_kwh": null_to_zero(
                _morning_sum("baseline_kwh").over(meter_event_window)
            ),
        }
    ).withColumn("adjustment_factor", _adjustment_factor(rules))
    cbl_kwh = F.col("baseline_kwh") * F.col("adjustment_factor")
    reduction_kwh = cbl_kwh - F.col("actual_kwh")
    return adjusted.filter(
        (F.col("phase") == EVENT) & F.isnotnull("actual_kwh")
    ).select(
        *METER_EVENT_KEYS,
        "slot",
        round_half_up(cbl_kwh, 4).alias("cbl_kwh"),
        round_half_up("actual_kwh", 4).alias("actual_kwh"),
        round_half_up(reduction_kwh, 4).alias("reduction_kwh"),
        round_half_up(reduction_kwh * SLOTS_PER_HOUR, 4).alias("reduction_kw"),
        *carry,
    )


def compute_meter_performance(
    meter_events: DataFrame, rules: BaselineRules = HIGH_5_OF_10
) -> DataFrame:
    """Compute the load reduction, response flag and baseline quality per meter and event.

    ``meter_events`` comes from :func:`peakledger.operators.baseline.join_lookback_history`. Meters without a baseline
    are kept, with null reductions.
    """
    quality_cols = ("baseline_quality_score", *QUALITY_PENALTIES)
    slot_baselines = compute_slot_baseline(
        with_quality(meter_events, rules), rules, carry=("event_date", *quality_cols)
    )
    passthrough_cols = ("event_date", *quality_cols, "adjustment_factor")
    totals = (
        compute_slot_reduction(slot_baselines, rules, carry=passthrough_cols)
        .groupBy(*METER_EVENT_KEYS, *passthrough_cols)
        .agg(
            F.avg("reduction_kw").alias("mean_kw"),
            F.max("reduction_kw").alias("max_kw_reduced"),
            *(
                F.sum(name).alias(name)
                for name in ("cbl_kwh", "actual_kwh", "reduction_kwh")
            ),
        )
    )
    return totals.select(
        *METER_EVENT_KEYS,
        "event_date",
        round_half_up("mean_kw", 4).alias("avg_kw_reduced"),
        "max_kw_reduced",
        null_to_false(denoised("mean_kw") > rules.response_kw).alias("responded_flag"),
        *quality_cols,
        round_half_up("adjustment_factor", 4).alias("morning_adjustment_factor"),
        *(
            round_half_up(name, 3).alias(f"total_{name}")
            for name in ("cbl_kwh", "actual_kwh", "reduction_kwh")
        ),
    )


def event_performance(
    performance: DataFrame, events: DataFrame, rules: BaselineRules = HIGH_5_OF_10
) -> DataFrame:
    """Aggregate participation and delivered power per event, and join the MW called and reported by the market.

    The participation rate divides responding meters by distinct accounts, so it can exceed 100%.
    """
    reduction_pct = F.when(
        F.col("total_cbl_kwh") > 0, percent("total_reduction_kwh", "total_cbl_kwh")
    )
    account_count = F.count_distinct(ACCOUNT_COL)
    responder_count = F.count_if("responded_flag")
    reduction_kwh = null_to_zero(exact_sum("total_reduction_kwh"))
    measured = performance.groupBy("event_id").agg(
        F.min("event_date").alias("event_date"),
        account_count.alias("customers_in_event"),
        responder_count.alias("responders"),
        percent(responder_count, account_count).alias("participation_rate_pct"),
        exact_mean("avg_kw_reduced").alias("avg_kw_reduced"),
        exact_mean(reduction_pct).alias("avg_performance_pct"),
        F.count_if(F.greatest(*QUALITY_PENALTIES)).alias("customers_with_bad_baseline"),
        reduction_kwh.alias("total_reduction_kwh"),
        (reduction_kwh / rules.event_hours).alias("total_kw_delivered"),
        (reduction_kwh / rules.event_hours / 1000).alias("total_mw_delivered"),
    )
    reported = events.select(
        "event_id", "mw_called", F.col("mw_delivered").alias("mw_delivered_iso")
    )
    return measured.join(reported, "event_id", "left")


def with_event_totals(performance: DataFrame, event_totals: DataFrame) -> DataFrame:
    """Add the event-level totals to each meter's row.

    Input files may contain any number of unknown event IDs, so ``event_totals`` is counted before it is broadcast.
    """
    return lookup_join(
        performance,
        event_totals.select("event_id", *EVENT_TOTAL_COLUMNS),
        ["event_id"],
        spread_by=METER_KEYS,
    )


def response_fatigue(performance: DataFrame) -> DataFrame:
    """Summarize responses by day number within a streak of consecutive event days, for meters with a baseline."""
    day_rank = F.dense_rank().over(
        Window.partitionBy(*METER_KEYS).orderBy("event_date")
    )
    streak_start = F.min("event_date").over(Window.partitionBy(*METER_KEYS, "run"))
    response_count = F.count_if("responded_flag")
    meter_event_count = F.count("*")
    return (
        performance.withColumn("run", F.date_sub("event_date", day_rank))
        .withColumn("day_in_a_row", F.datediff("event_date", streak_start) + 1)
        .filter(F.isnotnull("avg_kw_reduced"))
        .groupBy("day_in_a_row")
        .agg(
            meter_event_count.alias("meter_events"),
            response_count.alias("responses"),
            percent(response_count, meter_event_count).alias("response_pct"),
            exact_mean("avg_kw_reduced").alias("mean_kw_reduced"),
        )
    )


def find_negative_reductions(performance: DataFrame, limit: int = 20) -> DataFrame:
    """List up to ``limit`` meter events whose usage exceeded the baseline, ordered by event and account for review."""
    negative = performance.filter(F.col("total_reduction_kwh") < 0)
    report = negative.select(
        *METER_EVENT_KEYS, "total_cbl_kwh", "total_actual_kwh", "total_reduction_kwh"
    )
    return report.orderBy("event_id", ACCOUNT_COL, "meter_id").limit(limit)
