"""Reporting jobs for sign-up volume, funnel conversion and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peakledger.operators import funnels, growth
from peakledger.plans.tables import Inputs, open_tables

# Default as-of date for evaluating retention in the CRM funnel.
REPORTING_DATE = date(2025, 3, 1)


def crm_funnel(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Count the CRM customers that reach each of the six funnel stages, from lead to twelve-month retention."""
    tables = open_tables(spark, inputs, store_dir)
    return funnels.crm_funnel(
        tables.raw.read("crm_customers"), tables.enrollments, tables.events, as_of
    )


def portal_funnel(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Build the same six-stage funnel for portal sign-ups, with conversion rates and the largest drop-off stage."""
    tables = open_tables(spark, inputs, store_dir)
    return funnels.portal_funnel(tables.signups, tables.performance)


def funnel_dropoff(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return the portal funnel's authorization rate and largest drop-off stage."""
    return funnels.funnel_dropoff(portal_funnel(spark, inputs, store_dir))


def enrollment_kpis(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return the snapshot date and sign-up counts: total, active, churned this month and new this week."""
    return growth.enrollment_kpis(open_tables(spark, inputs, store_dir).signups)


def weekly_registrations(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Count sign-ups per partner, zone, market and week, with week-over-week growth."""
    weekly_counts = growth.count_weekly_registrations(
        open_tables(spark, inputs, store_dir).signups
    )
    return weekly_counts.orderBy(
        "partner_name", "utility_zone", "iso_market", "week_start_date"
    )


def recent_weekly_enrollment(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Count weekly sign-ups per partner over the last six months."""
    weekly_counts = growth.count_recent_weekly_enrollments(
        open_tables(spark, inputs, store_dir).signups
    )
    return weekly_counts.orderBy("week_start_date", "partner_name")


def partner_trend(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compare each partner's latest week of sign-ups with the previous one and flag declines."""
    return growth.partner_trend(
        recent_weekly_enrollment(spark, inputs, store_dir)
    ).orderBy("partner_name")


def partner_footprint(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Count each partner's sign-ups, thermostats and active homes by market and by zone."""
    footprint = growth.partner_footprint(open_tables(spark, inputs, store_dir).signups)
    return footprint.orderBy("partner_name", "area_type", "area")


def signup_cohort_retention(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compute the share of each partner's monthly sign-up cohort that has not opted out after 3, 6 and 12 months."""
    retention = growth.compute_cohort_retention(
        open_tables(spark, inputs, store_dir).signups
    )
    return retention.orderBy("partner_name", "cohort_month", "months_after")
