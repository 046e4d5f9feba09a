"""Health metrics for enrolled thermostats, per device and per partner."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null, null_to_false
from peakledger.functions.numbers import percent, round_half_up
from peakledger.functions.text import normalize_serial, trimmed
from peakledger.metering import ACCOUNT_COL, ACCOUNT_EVENT_KEYS
from peakledger.operators.growth import STABLE
from peakledger.operators.keyed import HotKeys, salted_join, with_group_totals
from peakledger.operators.linking import LINK_ACCOUNT
from peakledger.operators.signups import get_first_signup_per_serial, snapshot_date
from peakledger.operators.telemetry import compute_device_status
from peakledger.sources.scratch import materialize

ONLINE_DAYS = 7


def compute_device_health(
    signups: DataFrame,
    telemetry: DataFrame,
    partners: DataFrame,
    as_of: date | None = None,
    partner_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each enrolled thermostat's age, partner revenue share, last-seen time, runtime and connectivity.

    Some partner names differ between the portal and the CRM; ``partner_aliases`` maps portal names to CRM names.
    Thermostats without telemetry are kept, with null telemetry columns.
    """
    as_of_date = snapshot_date(signups, as_of)
    revenue_shares = partners.groupBy(F.col("partner_name").alias("crm_name")).agg(
        F.min_by("revenue_share_pct", "partner_id").alias("revenue_share_pct")
    )
    enrolled_devices = get_first_signup_per_serial(signups).withColumn(
        "crm_name", F.col("partner_name")
    )
    if partner_aliases:
        enrolled_devices = enrolled_devices.replace(
            dict(partner_aliases), subset=["crm_name"]
        )
    is_online = null_to_false(
        F.col("last_seen").cast("date") >= F.date_sub(as_of_date, ONLINE_DAYS)
    )
    return (
        enrolled_devices.join(
            compute_device_status(telemetry),
            F.col("device_serial") == F.col("device_id"),
            "left",
        )
        .join(F.broadcast(revenue_shares), "crm_name", "left")
        .select(
            "device_serial",
            "partner_name",
            F.datediff(as_of_date, "enrollment_date").alias("device_age_days"),
            "revenue_share_pct",
            "last_seen",
            "runtime_30day_avg",
            "connectivity_status",
            F.when(F.isnotnull("device_id"), is_online).alias("online_last_7d"),
        )
    )


def partner_scorecard(health: DataFrame, trends: DataFrame) -> DataFrame:
    """Return each partner's fleet size, mean device age, online percentage, revenue share and trend.

    The online percentage covers only devices with telemetry.
    """
    fleet_stats = (
        health.filter(F.isnotnull("partner_name"))
        .groupBy("partner_name")
        .agg(
            F.count("*").alias("total_devices"),
            round_half_up(F.avg("device_age_days"), 0).alias("avg_device_age_days"),
            percent(F.count_if("online_last_7d"), F.count("online_last_7d"), 1).alias(
                "pct_online_7d"
            ),
            F.max("revenue_share_pct").alias("revenue_share_pct"),
        )
    )
    scorecard = fleet_stats.join(
        trends.select("partner_name", "trend"), "partner_name", "left"
    )
    return scorecard.fillna({"trend": STABLE})


def find_device_id_mismatches(signups: DataFrame, responses: DataFrame) -> DataFrame:
    """Return serials found only in the portal or only in the device service, with two diagnostic flags.

    ``near_match`` means the other source has the serial with different case or padding. ``reported_missing`` means
    the service was queried for it and did not find it. ``responses`` must already be parsed and is scanned once.
    """

    def tag_with_source(serials_col: str, source: str) -> Column:
        serial_array = F.coalesce(serials_col, F.array())
        return F.transform(
            serial_array,
            lambda serial: F.struct(
                serial.alias("device_id"), F.lit(source).alias("source")
            ),
        )

    service_serials = F.concat(
        tag_with_source("devices.device_id", "telemetry"),
        tag_with_source("missing", "missing"),
    )
    portal_serials = signups.select(
        F.col("device_serial").alias("device_id"), F.lit("portal").alias("source")
    )
    serials = (
        responses.select(F.inline(service_serials))
        .unionByName(portal_serials)
        .filter(F.isnotnull("device_id"))
        .groupBy(normalize_serial("device_id").alias("device_id"))
        .agg(F.collect_set("source").alias("sources"))
        .withColumn("spelling", F.upper(trimmed("device_id")))
    )
    in_portal = F.array_contains("sources", "portal")
    in_telemetry = F.array_contains("sources", "telemetry")
    has_near_match = (F.bool_or(in_portal) & F.bool_or(in_telemetry)).alias(
        "near_match"
    )
    return (
        with_group_totals(
            serials, ["spelling"], has_near_match, spread_by=["device_id"]
        )
        .filter(in_portal != in_telemetry)
        .select(
            "device_id",
            F.when(in_portal, "portal_only").otherwise("telemetry_only").alias("side"),
            "near_match",
            F.array_contains("sources", "missing").alias("reported_missing"),
        )
    )


def device_meter_agreement(
    performance: DataFrame, linked_signups: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Count accounts per event by whether their meters, their thermostats, both or neither show a response."""
    meter_responses = performance.groupBy(*ACCOUNT_EVENT_KEYS).agg(
        F.bool_or("responded_flag").alias("meter_yes"),
        F.min("event_date").alias("runtime_date"),
    )
    thermostats = (
        linked_signups.select(LINK_ACCOUNT, "device_serial")
        .distinct()
        .toDF(ACCOUNT_COL, "device_id")
    )
    meter_responses = materialize(meter_responses, "meter-verdicts")
    thermostats = materialize(thermostats, "thermostats")
    # Hint a sort-merge join to prevent a broadcast: Spark's size estimate ignores the explode into daily rows.
    device_responses = (
        telemetry.filter(all_not_null("device_id", "responded_to_event"))
        .groupBy("device_id", "runtime_date")
        .agg(F.bool_or("responded_to_event").alias("reported"))
        .hint("merge")
    )
    device_events = salted_join(
        thermostats,
        meter_responses.drop("meter_yes"),
        [ACCOUNT_COL],
        "inner",
        spread_by=["device_id"],
    )
    hot_keys = HotKeys.of(thermostats, "device_id")
    event_responses = salted_join(
        device_events,
        device_responses,
        ["device_id", "runtime_date"],
        "inner",
        spread_by=[ACCOUNT_COL],
        hot=hot_keys,
    )
    responses_by_account = event_responses.groupBy(*ACCOUNT_EVENT_KEYS).agg(
        F.bool_or("reported").alias("device_yes")
    )
    accounts = meter_responses.join(
        responses_by_account, list(ACCOUNT_EVENT_KEYS), "left"
    )
    meter_responded = F.col("meter_yes")
    device_responded = F.col("device_yes")
    return accounts.groupBy("event_id").agg(
        F.count("*").alias("accounts"),
        F.count_if(meter_responded & device_responded).alias("both_yes"),
        F.count_if(meter_responded & ~device_responded).alias("meter_only"),
        F.count_if(~meter_responded & device_responded).alias("device_only"),
        F.count_if(~meter_responded & ~device_responded).alias("both_no"),
        F.count_if(device_responded.isNull()).alias("no_telemetry"),
    )
