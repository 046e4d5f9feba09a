"""Merge rules for upserting incoming batches into persistent tables.

Each table has a pair of functions. The first maps a batch to the table's schema, and the second reduces existing
and incoming rows to one per key. The second gives the same result however its input is ordered or batched.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null
from peakledger.functions.dates import minute_of_day, minute_interval
from peakledger.functions.numbers import exact_sum
from peakledger.metering import (
    METER_EVENT_KEYS,
    METER_SLOT_KEYS,
    SLOT_MINUTES,
    SLOTS_PER_FILE,
    SLOTS_PER_HOUR,
)
from peakledger.operators.grid import MARKET_DAY_KEY
from peakledger.operators.telemetry import explode_device_documents, runtime_columns

# Columns that determine the latest version, in order of precedence. Null sorts below any value.
_READ_VERSION = (
    "received_at",
    "source_file",
    "usage_kwh",
    "data_quality_flag",
    "is_event_window",
)
_DOCUMENT_ORDER = ("fetched_at", "response_id", "position")
_RUNTIME_VERSION = (
    *_DOCUMENT_ORDER,
    "entry",
    "runtime_minutes",
    "setpoint_delta_f",
    "mode",
    "responded_to_event",
)
_STATE_VERSION = (
    *_DOCUMENT_ORDER,
    "firmware_version",
    "connectivity_status",
    "battery_level",
)
_DEMAND_VERSION = ("fetched_at", "response_id", "demand_mwh", "origin")


def _get_latest_per_key(
    rows: DataFrame, keys: tuple[str, ...], version_cols: tuple[str, ...], *aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, with the aggregates ``aggs``, in the input's column order."""
    merged = rows.groupBy(*keys).agg(
        F.max(F.struct(*version_cols)).alias("newest"), *aggs
    )
    return merged.select(
        *(f"newest.{name}" if name in version_cols else name for name in rows.columns)
    )


def to_read_versions(valid_reads: DataFrame) -> DataFrame:
    """Map validated reads to the schema of the latest reads table."""
    return valid_reads.select(
        *METER_SLOT_KEYS,
        "usage_kwh",
        "data_quality_flag",
        "is_event_window",
        "source_file",
        "received_at",
        F.col("received_at").alias("first_received_at"),
    )


def latest_reads(versions: DataFrame) -> DataFrame:
    """Return the most recently received read per meter, event and slot, with the earliest arrival time."""
    return _get_latest_per_key(
        versions,
        METER_SLOT_KEYS,
        _READ_VERSION,
        F.min("first_received_at").alias("first_received_at"),
    )


def to_runtime_versions(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into dated runtime history entries, with the columns that give their fetch order."""
    documents = explode_device_documents(responses).filter(F.isnotnull("device_id"))
    entries = documents.select(
        "device_id",
        *_DOCUMENT_ORDER,
        F.posexplode("runtime_history").alias("entry", "day"),
    )
    daily_runtimes = entries.select(
        "device_id", *runtime_columns(F.col("day")), *_DOCUMENT_ORDER, "entry"
    )
    return daily_runtimes.filter(F.isnotnull("runtime_date"))


def latest_runtimes(versions: DataFrame) -> DataFrame:
    """Return the most recently fetched entry per thermostat and day."""
    return _get_latest_per_key(
        versions, ("device_id", "runtime_date"), _RUNTIME_VERSION
    )


def to_state_versions(responses: DataFrame) -> DataFrame:
    """Map the documents in parsed responses to the schema of the device state table."""
    documents = explode_device_documents(responses).filter(F.isnotnull("device_id"))
    return documents.select(
        "device_id",
        F.lit(1).cast("bigint").alias("documents"),
        *_STATE_VERSION,
        F.col("last_seen_timestamp").alias("last_seen"),
    )


def latest_states(versions: DataFrame) -> DataFrame:
    """Return each thermostat's most recently fetched document, with its document count and maximum ``last_seen``."""
    aggs = [
        F.sum("documents").alias("documents"),
        F.max("last_seen").alias("last_seen"),
    ]
    return _get_latest_per_key(versions, ("device_id",), _STATE_VERSION, *aggs)


def cache_to_demand_rows(grid_cache: DataFrame) -> DataFrame:
    """Average the cleaned cache per market and day into demand table rows, which rank as older than any response."""
    return (
        grid_cache.filter(all_not_null(*MARKET_DAY_KEY, "demand_mwh"))
        .groupBy(*MARKET_DAY_KEY)
        .agg(
            F.avg("demand_mwh").alias("demand_mwh"),
            F.avg("avg_temperature_f").alias("avg_temperature_f"),
            F.lit("cache").alias("origin"),
            F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
            F.lit(None).cast("bigint").alias("response_id"),
        )
    )


def responses_to_demand_rows(responses: DataFrame) -> DataFrame:
    """Map flattened grid responses to the schema of the demand table."""
    return responses.filter(all_not_null(*MARKET_DAY_KEY, "demand_mwh")).select(
        *MARKET_DAY_KEY,
        "demand_mwh",
        "avg_temperature_f",
        F.lit("response").alias("origin"),
        "fetched_at",
        "response_id",
    )


def latest_demand(versions: DataFrame) -> DataFrame:
    """Return the latest fetched demand per market and day. Responses have no temperature and never overwrite one."""
    return _get_latest_per_key(
        versions,
        MARKET_DAY_KEY,
        _DEMAND_VERSION,
        F.max("avg_temperature_f").alias("avg_temperature_f"),
    )


def to_load_increments(new_reads: DataFrame) -> DataFrame:
    """Map reads that have not been counted yet to the schema of the fleet load table."""
    minute = minute_of_day("local_ts")
    midnight = F.col("local_ts").cast("date").cast("timestamp_ntz")
    return new_reads.select(
        "event_id",
        (midnight + minute_interval(minute - minute % SLOT_MINUTES)).alias(
            "window_start"
        ),
        F.lit(1).cast("bigint").alias("read_count"),
        F.col("usage_kwh").alias("total_kwh"),
        (F.col("usage_kwh") * SLOTS_PER_HOUR).alias("avg_kw"),
    )


def total_load(increments: DataFrame) -> DataFrame:
    """Aggregate the read count, total energy and mean load per meter for each event and 15-minute window."""
    read_count = F.sum("read_count")
    kwh = exact_sum("total_kwh")
    return increments.groupBy("event_id", "window_start").agg(
        read_count.alias("read_count"),
        kwh.alias("total_kwh"),
        (kwh * SLOTS_PER_HOUR / read_count).alias("avg_kw"),
    )


def to_slot_arrivals(valid_reads: DataFrame) -> DataFrame:
    """Map validated reads to the schema of the arrival times table."""
    received_at = F.col("received_at")
    return valid_reads.select(
        *METER_SLOT_KEYS,
        received_at.alias("first_received_at"),
        received_at.alias("last_received_at"),
    )


def _arrival_range_aggs() -> list[Column]:
    return [
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    ]


def arrival_spans(arrivals: DataFrame) -> DataFrame:
    """Return the first and last arrival time per meter, event and slot."""
    return arrivals.groupBy(*METER_SLOT_KEYS).agg(*_arrival_range_aggs())


def compute_meter_progress(spans: DataFrame) -> DataFrame:
    """Count the received and missing slots per meter and event, and record when the last required slot arrived."""
    slots_received = F.count("*")
    totals = spans.groupBy(*METER_EVENT_KEYS).agg(
        slots_received.alias("slots_received"),
        F.greatest(SLOTS_PER_FILE - slots_received, F.lit(0)).alias("slots_missing"),
        *_arrival_range_aggs(),
    )
    # Filtering on the rank lets Spark keep only that many rows per meter and event before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*METER_EVENT_KEYS).orderBy("first_received_at")
    )
    last_required_slots = spans.withColumn("rank", rank).filter(
        F.col("rank") == SLOTS_PER_FILE
    )
    completion_times = last_required_slots.select(
        *METER_EVENT_KEYS, F.col("first_received_at").alias("completed_at")
    )
    return totals.join(completion_times, list(METER_EVENT_KEYS), "left")
