"""Baseline accuracy metrics: method comparison and backtesting on non-event days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null
from peakledger.functions.numbers import exact_mean, round_half_up
from peakledger.metering import ACCOUNT_EVENT_KEYS, METER_KEYS, SLOT_MINUTES
from peakledger.operators.baseline import HIGH_5_OF_10, BaselineRules
from peakledger.operators.crm import exclude_event_days
from peakledger.operators.profiles import filter_valid_history

# Start hour of the backtest's simulated events.
BACKTEST_HOUR = 14


def compare_baseline_methods(
    usage: DataFrame, performance: DataFrame, rules: BaselineRules = HIGH_5_OF_10
) -> DataFrame:
    """Compare per-meter load reduction under the simple baseline and the customer baseline (CBL) for each event.

    Also counts the accounts for which the methods disagree on whether the response threshold was exceeded.
    """
    cbl_reductions = performance.groupBy(*ACCOUNT_EVENT_KEYS).agg(
        exact_mean("avg_kw_reduced").alias("cbl_kw")
    )
    simple_kw = F.col("kw_reduced")
    cbl_kw = F.col("cbl_kw")
    is_conflict = (round_half_up(simple_kw, 6) > rules.response_kw) != (
        round_half_up(cbl_kw, 6) > rules.response_kw
    )
    return (
        usage.join(cbl_reductions, list(ACCOUNT_EVENT_KEYS))
        .filter(all_not_null(simple_kw, cbl_kw))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("accounts"),
            exact_mean(simple_kw).alias("mean_simple_kw"),
            exact_mean(cbl_kw).alias("mean_cbl_kw"),
            exact_mean(F.abs(simple_kw - cbl_kw)).alias("mean_abs_gap_kw"),
            F.count_if(is_conflict).alias("verdict_conflicts"),
        )
    )


def backtest(
    history: DataFrame,
    events: DataFrame,
    rules: BaselineRules = HIGH_5_OF_10,
    start_hour: int = BACKTEST_HOUR,
) -> DataFrame:
    """Compute the unadjusted baseline's bias and RMSE per meter over eligible non-event days with a full lookback.

    History is aggregated to one total per meter and day before the shuffle; a sliding window then builds the lookback.
    """
    slots = range(
        start_hour * 60, start_hour * 60 + int(rules.event_hours * 60), SLOT_MINUTES
    )
    eligible_reads = exclude_event_days(
        filter_valid_history(history).filter(
            F.col("minute").between(slots[0], slots[-1])
        ),
        events,
    )
    total_kwh = sum(
        F.avg(F.when(F.col("minute") == minute, F.col("usage_kwh"))) for minute in slots
    )
    daily_totals = (
        eligible_reads.groupBy(*METER_KEYS, "day")
        .agg(total_kwh.alias("kwh"))
        .filter(F.isnotnull("kwh"))
    )

    meter_window = Window.partitionBy(*METER_KEYS).orderBy("day")
    with_lookback = daily_totals.withColumns(
        {
            "lookback": F.collect_list("kwh").over(
                meter_window.rowsBetween(-rules.lookback_days, -1)
            ),
            "oldest": F.lag("day", rules.lookback_days).over(meter_window),
        }
    )
    top_daily_kwh = F.slice(F.sort_array("lookback", asc=False), 1, rules.baseline_days)
    predicted_kwh = (
        F.aggregate(top_daily_kwh, F.lit(0.0), lambda acc, x: acc + x)
        / rules.baseline_days
    )
    return (
        with_lookback.filter(F.datediff("day", "oldest") <= rules.search_days)
        .withColumn("error", predicted_kwh - F.col("kwh"))
        .groupBy(*METER_KEYS)
        .agg(
            F.count("*").alias("days_tested"),
            F.avg("kwh").alias("mean_actual_kwh"),
            F.avg("error").alias("bias_kwh"),
            F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse_kwh"),
        )
    )
