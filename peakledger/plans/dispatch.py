"""Reporting jobs for demand response events: dispatch timing, customer eligibility and delivery."""

from pyspark.sql import DataFrame, SparkSession

from peakledger.operators import events, grid, performance
from peakledger.operators.baseline import HIGH_5_OF_10, BaselineRules
from peakledger.plans.tables import Inputs, open_tables


def peak_demand_days(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return all market days, flagging those at or above the market's 90th percentile of summer demand."""
    return grid.flag_peak_days(open_tables(spark, inputs, store_dir).grid)


def event_grid_context(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return each event with that day's grid demand and peak flag, and its market's mean across all events."""
    return open_tables(spark, inputs, store_dir).event_context.orderBy("event_id")


def peak_event_share(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compute the share of events dispatched on their market's peak demand days."""
    tables = open_tables(spark, inputs, store_dir)
    return grid.compute_peak_event_share(tables.events, tables.grid)


def event_delivery(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return each event's called and delivered MW, and the share of enrolled customers who were active."""
    tables = open_tables(spark, inputs, store_dir)
    return events.event_delivery(
        tables.events, tables.programs, tables.enrollments
    ).orderBy("event_date", "event_id")


def event_performance(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Return each event's MW and participation measured against baselines, alongside the called and reported MW."""
    tables = open_tables(spark, inputs, store_dir, rules)
    return performance.event_performance(
        tables.performance, tables.events, rules
    ).orderBy("event_date", "event_id")


def event_scorecard(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Rate each event green, yellow or red by its reported delivery, and include its measured performance."""
    tables = open_tables(spark, inputs, store_dir, rules)
    event_metrics = performance.event_performance(
        tables.performance, tables.events, rules
    )
    return events.build_event_scorecard(tables.events, event_metrics).orderBy(
        "event_date", "event_id"
    )


def event_mw_long(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Unpivot each event's called and delivered MW to long format for charts and exports."""
    unpivoted_df = events.unpivot_event_mw(open_tables(spark, inputs, store_dir).events)
    return unpivoted_df.orderBy("event_date", "event_id", "metric")


def eligible_customer_events(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return the customers eligible for each event and whether any meter data was received for them."""
    tables = open_tables(spark, inputs, store_dir)
    customers = tables.raw.read("crm_customers")
    reads = tables.raw.read("meter_reads")
    return events.eligible_customer_events(
        tables.enrollments, tables.events, customers, reads
    )


def capacity_realization(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compare the kW committed by active customers with the kW measured on their meters for each event."""
    tables = open_tables(spark, inputs, store_dir)
    customers = tables.raw.read("crm_customers")
    realization = events.capacity_realization(
        tables.enrollments, tables.events, customers, tables.performance
    )
    return realization.orderBy("event_id")


def response_fatigue(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Measure whether meter response declines over consecutive dispatch days, such as during a heat wave."""
    return performance.response_fatigue(
        open_tables(spark, inputs, store_dir).performance
    ).orderBy("day_in_a_row")
