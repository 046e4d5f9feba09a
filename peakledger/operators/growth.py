"""Enrollment metrics: KPIs, weekly growth, partner footprints and cohort retention."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null, null_to_zero
from peakledger.functions.dates import portal_date, week_label, week_start
from peakledger.functions.numbers import percent
from peakledger.operators.signups import OPTED_OUT, is_active_signup, snapshot_date

DECLINING = "declining"
STABLE = "stable_or_growing"


def enrollment_kpis(signups: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row with total and active sign-ups, month-to-date opt-outs and week-to-date enrollments."""
    as_of_date = snapshot_date(signups, as_of)
    counts = signups.agg(
        F.count("*").alias("total_enrolled"),
        F.count_if(is_active_signup()).alias("active_today"),
        F.count_if(portal_date("opt_out_date") >= F.trunc(as_of_date, "month")).alias(
            "churned_this_month"
        ),
        F.count_if(F.col("enrollment_date") >= week_start(as_of_date)).alias(
            "new_this_week"
        ),
    )
    return counts.select(as_of_date.alias("as_of"), "*")


def count_weekly_registrations(signups: DataFrame) -> DataFrame:
    """Count sign-ups per partner, zone, market and week, and compare with the group's previous non-empty week.

    A week that spans two years is split into one row per year, both with the same start date.
    """
    group_cols = ["partner_name", "utility_zone", "iso_market"]
    enrollment_date = F.col("enrollment_date")
    first_day = F.greatest(
        week_start(enrollment_date), F.trunc(enrollment_date, "year")
    )
    weekly_counts = (
        signups.filter(enrollment_date.isNotNull())
        .groupBy(*group_cols, first_day.alias("first_day"))
        .count()
    )
    count = F.col("count")
    prior_count = F.lag(count).over(
        Window.partitionBy(*group_cols).orderBy("first_day")
    )
    return weekly_counts.select(
        *group_cols,
        week_label("first_day").alias("enroll_week"),
        week_start("first_day").alias("week_start_date"),
        count.alias("devices_enrolled"),
        prior_count.alias("devices_enrolled_prior_week"),
        (count - null_to_zero(prior_count)).alias("wow_device_change"),
        percent(count - prior_count, prior_count, 1).alias("wow_growth_pct"),
    )


def count_recent_weekly_enrollments(
    signups: DataFrame, as_of: date | None = None, months: int = 6
) -> DataFrame:
    """Count sign-ups per week and partner, for weeks starting within the last ``months`` months."""
    weekly_counts = (
        signups.filter(all_not_null("enrollment_date", "partner_name"))
        .groupBy(week_start("enrollment_date").alias("week_start_date"), "partner_name")
        .agg(F.count("*").alias("devices_enrolled"))
    )
    return weekly_counts.filter(
        F.col("week_start_date") >= F.add_months(snapshot_date(signups, as_of), -months)
    )


def partner_trend(weekly_counts: DataFrame) -> DataFrame:
    """Classify each partner's enrollment trend by comparing its two most recent weeks in ``weekly_counts``."""
    prior_count = F.lag("devices_enrolled").over(
        Window.partitionBy("partner_name").orderBy("week_start_date")
    )
    latest_counts = (
        weekly_counts.withColumn("previous", prior_count)
        .groupBy("partner_name")
        .agg(
            F.max("week_start_date").alias("latest_week"),
            F.max_by("devices_enrolled", "week_start_date").alias("latest_enrolled"),
            F.max_by("previous", "week_start_date").alias("previous_enrolled"),
        )
    )
    is_declining = F.col("latest_enrolled") < F.col("previous_enrolled")
    return latest_counts.withColumn(
        "trend", F.when(is_declining, DECLINING).otherwise(STABLE)
    )


def partner_footprint(signups: DataFrame) -> DataFrame:
    """Count each partner's sign-ups, thermostats and active sign-ups by market and by zone in a single pass."""
    renamed = signups.withColumnsRenamed(
        {"iso_market": "market", "utility_zone": "zone"}
    )
    return (
        renamed.unpivot(
            ["partner_name", "device_serial", "enrollment_status"],
            ["market", "zone"],
            "area_type",
            "area",
        )
        .filter(all_not_null("partner_name", "area"))
        .groupBy("partner_name", "area_type", "area")
        .agg(
            F.count("*").alias("signups"),
            F.count("device_serial").alias("devices"),
            F.count_if(is_active_signup()).alias("active"),
        )
    )


def compute_cohort_retention(
    signups: DataFrame, as_of: date | None = None, months: Sequence[int] = (3, 6, 12)
) -> DataFrame:
    """Compute retention per partner, enrollment month and horizon.

    A sign-up is eligible once it reaches the horizon, and is retained if it had not opted out by then.
    """
    horizon_date = F.add_months("enrollment_date", "months_after")
    is_retained = ~F.col("enrollment_status").eqNullSafe(OPTED_OUT) | (
        F.col("opt_out_day") > horizon_date
    )
    eligible_count = F.count("*")
    retained_count = F.count_if(is_retained)
    return (
        signups.filter(all_not_null("partner_name", "enrollment_date"))
        .withColumn("opt_out_day", portal_date("opt_out_date"))
        .withColumn("months_after", F.explode(F.lit(list(months))))
        .filter(horizon_date <= snapshot_date(signups, as_of))
        .groupBy(
            "partner_name",
            F.trunc("enrollment_date", "month").alias("cohort_month"),
            "months_after",
        )
        .agg(
            eligible_count.alias("due"),
            retained_count.alias("retained"),
            percent(retained_count, eligible_count).alias("retention_pct"),
        )
    )
