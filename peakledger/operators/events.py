"""Event reports on called capacity, enrollment and delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakledger.functions.accounts import strip_leading_zeros
from peakledger.functions.columns import all_not_null, null_to_false, null_to_zero
from peakledger.functions.dates import parse_iso_date
from peakledger.functions.numbers import exact_sum, percent
from peakledger.metering import ACCOUNT_COL, ACCOUNT_EVENT_KEYS
from peakledger.operators.crm import (
    get_billing_keys,
    is_active_enrollment,
    with_event_day,
)
from peakledger.operators.keyed import HotKeys, salted_join

# Minimum delivery for each status, as a percentage of called MW. Anything else is red.
GREEN_THRESHOLD_PCT = 85
YELLOW_THRESHOLD_PCT = 70


def _broadcast_events(events: DataFrame) -> DataFrame:
    """Broadcast events: the table does not grow with the fleet, and a shuffle on its few program IDs would skew."""
    return F.broadcast(
        with_event_day(events).select("event_id", "program_id", "event_day")
    )


def event_delivery(
    events: DataFrame, programs: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Return delivered versus called MW per event, with enrolled and active customer counts as of the event date.

    Only events of programs with enrollments are included. Customer counts are pre-aggregated by enrollment date to
    avoid joining events to individual customers.
    """
    enrollment_counts = (
        enrollments.groupBy("program_id", "customer_id")
        .agg(
            F.min("enrolled_date").alias("enrolled_since"),
            F.min(F.when(is_active_enrollment(), F.col("enrolled_date"))).alias(
                "active_since"
            ),
        )
        .groupBy("program_id", "enrolled_since", "active_since")
        .count()
    )
    enrolled_count, active_count = (
        null_to_zero(
            F.sum(F.when(F.col(date_col) <= F.col("event_day"), F.col("count")))
        )
        for date_col in ("enrolled_since", "active_since")
    )
    event_cols = [
        "event_id",
        "event_date",
        "iso_market",
        "event_type",
        "program_name",
        "mw_called",
        "mw_delivered",
    ]
    return (
        with_event_day(events)
        .join(programs.select("program_id", "program_name"), "program_id")
        .join(enrollment_counts, "program_id")
        .groupBy(*event_cols)
        .agg(
            percent("mw_delivered", "mw_called", 1).alias("performance_pct"),
            enrolled_count.alias("enrolled_customers"),
            active_count.alias("responded_customers"),
            percent(active_count, enrolled_count, 1).alias("customer_response_pct"),
            F.max("temperature_f").alias("temperature_f"),
        )
    )


def build_event_scorecard(events: DataFrame, performance: DataFrame) -> DataFrame:
    """Rate each event by its market-reported delivery and add the metered performance metrics.

    ``performance`` is either event-level performance or the stored meter-level rows, which repeat the event metrics.
    """
    metric_cols = [
        "participation_rate_pct",
        "avg_performance_pct",
        "total_mw_delivered",
    ]
    event_metrics = performance.groupBy("event_id").agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
    delivery_pct = percent("mw_delivered", "mw_called", 1)
    status = (
        F.when(delivery_pct >= GREEN_THRESHOLD_PCT, "green")
        .when(delivery_pct >= YELLOW_THRESHOLD_PCT, "yellow")
        .otherwise("red")
    )
    return events.join(event_metrics, "event_id", "left").select(
        "event_id",
        parse_iso_date("event_date").alias("event_date"),
        "mw_called",
        "mw_delivered",
        delivery_pct.alias("performance_pct"),
        status.alias("performance_status"),
        *metric_cols,
    )


def unpivot_event_mw(events: DataFrame) -> DataFrame:
    """Unpivot called and delivered MW into two rows per event for charting."""
    parsed_events = events.withColumn("event_date", parse_iso_date("event_date"))
    return parsed_events.unpivot(
        ["event_id", "event_date"], ["mw_called", "mw_delivered"], "metric", "mw"
    )


def eligible_customer_events(
    enrollments: DataFrame,
    events: DataFrame,
    customers: DataFrame,
    raw_reads: DataFrame,
) -> DataFrame:
    """Return the customers actively enrolled in each event's program by the event date, flagging those with reads."""
    active_customers = (
        enrollments.filter(is_active_enrollment())
        .groupBy("program_id", "customer_id")
        .agg(F.min("enrolled_date").alias("eligible_since"))
        .join(get_billing_keys(customers), "customer_id", "left")
    )
    eligible = active_customers.join(_broadcast_events(events), "program_id").filter(
        F.col("eligible_since") <= F.col("event_day")
    )
    accounts_with_reads = (
        raw_reads.filter(all_not_null(*ACCOUNT_EVENT_KEYS))
        .select(
            "event_id",
            strip_leading_zeros(ACCOUNT_COL).alias("account_key"),
            F.lit(True).alias("has_reads"),
        )
        .distinct()
    )
    hot_keys = HotKeys.of(active_customers, "account_key")
    return salted_join(
        eligible,
        accounts_with_reads,
        ["account_key", "event_id"],
        spread_by=["customer_id"],
        hot=hot_keys,
    ).select(
        "event_id",
        "customer_id",
        "eligible_since",
        null_to_false("has_reads").alias("has_reads"),
    )


def capacity_realization(
    enrollments: DataFrame,
    events: DataFrame,
    customers: DataFrame,
    performance: DataFrame,
) -> DataFrame:
    """Compare active customers' latest pledged kW with their metered kW reduction for each event.

    Both sides are aggregated per account before the join, so shared accounts do not cause fan-out.
    """
    latest_pledge = F.max(F.struct("enrolled_date", "enrollment_id", "capacity_kw"))[
        "capacity_kw"
    ]
    pledges = (
        enrollments.filter(is_active_enrollment())
        .join(get_billing_keys(customers), "customer_id", "left")
        .join(_broadcast_events(events), "program_id")
        .filter(F.col("enrolled_date") <= F.col("event_day"))
        .groupBy("event_id", "account_key", "customer_id")
        .agg(latest_pledge.alias("capacity_kw"))
        .groupBy("event_id", "account_key")
        .agg(F.count("*").alias("customers"), exact_sum("capacity_kw").alias("pledged"))
    )
    deliveries = performance.groupBy(
        "event_id", strip_leading_zeros(ACCOUNT_COL).alias("account_key")
    ).agg(exact_sum("avg_kw_reduced").alias("delivered"))
    totals = (
        pledges.join(deliveries, ["event_id", "account_key"], "left")
        .groupBy("event_id")
        .agg(
            F.sum("customers").alias("pledged_customers"),
            exact_sum("pledged").alias("pledged_kw"),
            exact_sum(F.when(F.isnotnull("delivered"), F.col("pledged"))).alias(
                "metered_pledged_kw"
            ),
            exact_sum("delivered").alias("delivered_kw"),
        )
    )
    all_events = events.select("event_id").join(totals, "event_id", "left").fillna(0)
    return all_events.withColumn(
        "realization_pct", percent("delivered_kw", "metered_pledged_kw")
    )
