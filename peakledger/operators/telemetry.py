"""Parsing of the thermostat service's bulk responses into flat rows and per-device aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peakledger.functions.columns import null_to_zero
from peakledger.functions.dates import from_epoch_seconds, parse_iso_date
from peakledger.functions.documents import parse_body
from peakledger.functions.numbers import finite_or_null
from peakledger.functions.text import normalize_serial
from peakledger.sources.schemas import DEVICE_RESPONSE_SCHEMA


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Parse each response into ``requested``, ``missing`` and ``devices`` (null if the response is malformed).

    The fields are extracted with a generator expression so that downstream filters do not repeat the parse.
    """
    return payloads.select(
        "*",
        F.inline(
            F.array(parse_body("body", StructType.fromDDL(DEVICE_RESPONSE_SCHEMA)))
        ),
    )


def is_valid_response() -> Column:
    """Return whether a parsed response was valid JSON with a list of devices."""
    return F.isnotnull("devices")


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Return the ID and fetch time of each malformed response so that it can be refetched."""
    return responses.filter(~is_valid_response()).select("response_id", "fetched_at")


def explode_device_documents(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per device document, with its array ``position``. History stays nested."""
    documents = responses.select(
        "response_id",
        "fetched_at",
        F.posexplode("devices").alias("position", "document"),
    )
    return documents.select(
        "response_id", "fetched_at", "position", "document.*"
    ).withColumns(
        {
            "device_id": normalize_serial("device_id"),
            "last_seen_timestamp": from_epoch_seconds("last_seen_timestamp"),
            "battery_level": F.when(
                F.col("battery_level") % 1 == 0, F.col("battery_level").try_cast("int")
            ),
        }
    )


def runtime_columns(entry: Column) -> list[Column]:
    """Return the cleaned columns of a runtime history entry."""
    return [
        parse_iso_date(entry["date"]).alias("runtime_date"),
        F.when(
            entry["runtime_minutes"] % 1 == 0, entry["runtime_minutes"].try_cast("int")
        ).alias("runtime_minutes"),
        finite_or_null(entry["setpoint_delta_f"]).alias("setpoint_delta_f"),
        entry["mode"].alias("mode"),
        entry["responded_to_event"].alias("responded_to_event"),
    ]


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten responses to one row per document and history day. A document without history yields one flagged row."""
    devices = explode_device_documents(responses).select(
        "device_id",
        "firmware_version",
        "last_seen_timestamp",
        "battery_level",
        "connectivity_status",
        F.col("location.zip").alias("location_zip"),
        F.col("location.state").alias("location_state"),
        finite_or_null("location.lat").alias("location_lat"),
        finite_or_null("location.lon").alias("location_lon"),
        (null_to_zero(F.array_size("runtime_history")) == 0).alias(
            "runtime_history_empty"
        ),
        "runtime_history",
    )
    exploded_df = devices.withColumn("entry", F.explode_outer("runtime_history"))
    return exploded_df.select("*", *runtime_columns(F.col("entry"))).drop(
        "runtime_history", "entry"
    )


def clean_telemetry(payloads: DataFrame) -> DataFrame:
    """Parse the payloads and flatten all valid responses."""
    return flatten_responses(parse_responses(payloads))


def aggregate_device_telemetry(telemetry: DataFrame) -> DataFrame:
    """Aggregate all fetched days per thermostat: last seen time, whether any history was empty, mean daily runtime."""
    return (
        telemetry.filter(F.isnotnull("device_id"))
        .groupBy("device_id")
        .agg(
            F.max("last_seen_timestamp").alias("device_last_seen"),
            F.bool_or("runtime_history_empty").alias("runtime_history_empty"),
            F.avg("runtime_minutes").alias("runtime_30day_avg"),
        )
    )


def compute_device_status(telemetry: DataFrame) -> DataFrame:
    """Compute each thermostat's last seen time, mean daily runtime and the connectivity reported with its latest day.

    Daily rows are pre-aggregated with a hash aggregate so that only one row per document is sorted.
    """
    document_stats = (
        telemetry.filter(F.isnotnull("device_id"))
        .groupBy(
            "device_id",
            "last_seen_timestamp",
            "connectivity_status",
            F.isnull("runtime_date").alias("undated"),
        )
        .agg(
            F.max("runtime_date").alias("last_day"),
            F.sum("runtime_minutes").alias("minutes"),
            F.count("runtime_minutes").alias("days"),
        )
    )
    status_struct = F.struct(
        "undated",
        "last_day",
        F.isnull("last_seen_timestamp"),
        "last_seen_timestamp",
        "connectivity_status",
    )
    latest_status = F.max(F.when(F.isnotnull("connectivity_status"), status_struct))
    return document_stats.groupBy("device_id").agg(
        F.max("last_seen_timestamp").alias("last_seen"),
        F.try_divide(F.sum("minutes"), F.sum("days")).alias("runtime_30day_avg"),
        latest_status["connectivity_status"].alias("connectivity_status"),
    )
