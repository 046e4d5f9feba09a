"""Jobs that expose each step from meter reads to measured load reduction, and validate the baselines."""

from pyspark.sql import DataFrame, SparkSession

from peakledger.operators import accuracy, baseline, controls, performance, usage
from peakledger.operators.baseline import HIGH_5_OF_10, BaselineRules
from peakledger.plans.tables import Inputs, open_tables


def event_usage(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return the simple baseline: each account's mean load before and during each event, and the reduction."""
    return open_tables(spark, inputs, store_dir).usage


def account_usage(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Aggregate participation, mean reduction and energy totals per account across events."""
    return usage.aggregate_account_usage(open_tables(spark, inputs, store_dir).usage)


def event_slots(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Return each meter's actual usage per 15-minute interval for the event window and the two hours before it."""
    tables = open_tables(spark, inputs, store_dir)
    return baseline.build_event_slots(tables.reads, rules, tables.hot_meters)


def lookback_days(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Return each meter's ten latest complete non-event days before an event, flagging the top five by usage."""
    return baseline.lookback_days(
        open_tables(spark, inputs, store_dir, rules).meter_events, rules
    )


def slot_baseline(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Return the unadjusted customer baseline and actual usage per meter, event and 15-minute interval."""
    return baseline.compute_slot_baseline(
        open_tables(spark, inputs, store_dir, rules).meter_events, rules
    )


def morning_adjustment(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Compute each meter's baseline adjustment factor from its usage just before the event, capped at 20%."""
    return performance.morning_adjustment(
        slot_baseline(spark, inputs, store_dir, rules), rules
    )


def slot_reduction(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Return the adjusted baseline, actual usage and load reduction for each 15-minute interval of an event."""
    return performance.compute_slot_reduction(
        slot_baseline(spark, inputs, store_dir, rules), rules
    )


def baseline_quality(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Score each baseline's reliability based on sufficient lookback days, stable usage and no estimated reads."""
    return baseline.baseline_quality(
        open_tables(spark, inputs, store_dir, rules).meter_events, rules
    )


def meter_performance(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Return the load reduction, response flag and baseline quality per meter and event."""
    return open_tables(spark, inputs, store_dir, rules).performance


def negative_reductions(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return a review list of twenty meters whose usage exceeded their baseline during an event."""
    return performance.find_negative_reductions(
        open_tables(spark, inputs, store_dir).performance
    )


def baseline_method_comparison(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Compare each event's load reduction under the simple baseline and the customer baseline."""
    tables = open_tables(spark, inputs, store_dir, rules)
    return accuracy.compare_baseline_methods(
        tables.usage, tables.performance, rules
    ).orderBy("event_id")


def baseline_backtest(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Compute each meter's baseline bias and error by backtesting on historical non-event days."""
    tables = open_tables(spark, inputs, store_dir)
    return accuracy.backtest(tables.raw.read("meter_history"), tables.events, rules)


def control_group_impact(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Measure each dispatched meter's load reduction against a similar control meter not dispatched that day."""
    tables = open_tables(spark, inputs, store_dir)
    return controls.control_group_impact(
        tables.raw.read("meter_reads"), tables.history, tables.events
    )
