"""Reporting jobs for the thermostat fleet."""

from pyspark.sql import DataFrame, SparkSession

from peakledger.operators import fleet, growth, telemetry
from peakledger.plans.tables import Inputs, open_tables


def device_rollup(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return each thermostat's last seen time, empty history flag and mean daily runtime."""
    return telemetry.aggregate_device_telemetry(
        open_tables(spark, inputs, store_dir).telemetry
    )


def device_health(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return each enrolled thermostat's last seen time, runtime, connectivity, age and partner revenue share."""
    tables = open_tables(spark, inputs, store_dir)
    return fleet.compute_device_health(
        tables.signups, tables.telemetry, tables.partners
    )


def partner_scorecard(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return each partner's fleet size, mean device age, share recently online, revenue share and sign-up trend."""
    tables = open_tables(spark, inputs, store_dir)
    health = fleet.compute_device_health(
        tables.signups, tables.telemetry, tables.partners
    )
    scorecard = fleet.partner_scorecard(
        health,
        growth.partner_trend(growth.count_recent_weekly_enrollments(tables.signups)),
    )
    return scorecard.orderBy("partner_name")


def device_id_mismatches(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Find thermostats present only in the portal or only in the device service, flagging ID formatting mismatches."""
    tables = open_tables(spark, inputs, store_dir)
    return fleet.find_device_id_mismatches(tables.signups, tables.responses)


def device_meter_agreement(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compare thermostat-reported responses with metered responses for each event."""
    tables = open_tables(spark, inputs, store_dir)
    return fleet.device_meter_agreement(
        tables.performance, tables.linked, tables.telemetry
    )
