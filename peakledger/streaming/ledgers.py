"""Persistent tables, each with the logic that applies one batch to it.

``apply`` takes the batch id as its ``version``. Replaying a committed batch is a no-op, and replaying a partially
applied one completes it, which is what ``foreachBatch`` needs for exactly-once results. A ledger's ``numbered``
tables are therefore bound to the stream checkpoint that assigns its batch ids.

The three upsert ledgers at the end ignore the batch id, since their merges are idempotent. Batch jobs and streams
can therefore both write to them, one at a time.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.metering import ACCOUNT_COL, METER_SLOT_KEYS
from peakledger.operators import merges
from peakledger.operators.keyed import first_per_key
from peakledger.operators.reads import is_negative, validate_reads
from peakledger.operators.telemetry import is_valid_response, parse_responses
from peakledger.sources.schemas import RAW_SCHEMAS
from peakledger.sources.scratch import materialize, working_space
from peakledger.sources.store import DatasetStore
from peakledger.sources.versioned import AppendTable, MergeTable

# Event ids are assigned in dispatch order, so files for consecutive events arrive together and share a partition.
EVENTS_PER_PARTITION = 4
NUM_EVENT_PARTITIONS = 1024

# Thermostat state updates are compacted to one row per thermostat after this many batches.
STATE_FOLD_BATCHES = 32

_SLOT_SCHEMA = "utility_account_id string, meter_id string, event_id bigint, local_ts timestamp_ntz"
_REJECTED_READ_SCHEMA = (
    f"{RAW_SCHEMAS['meter_reads']}, local_ts timestamp_ntz, reason string"
)


def _day_partition(time_col: str) -> Column:
    return F.unix_date(F.col(time_col).cast("date"))


def _month_partition(time_col: str) -> Column:
    return F.year(time_col) * 100 + F.month(time_col)


def event_partition() -> Column:
    """Return the partition expression for rows with an ``event_id``."""
    return F.pmod(
        F.floor(F.col("event_id") / EVENTS_PER_PARTITION), F.lit(NUM_EVENT_PARTITIONS)
    )


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.isnull("reason"))


def _filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.isnotnull("reason"))


class IngestedReads:
    """Deduplicated valid reads. Invalid rows go to ``quarantine`` with their rejection reason."""

    KEY = (ACCOUNT_COL, "local_ts", "usage_kwh")
    SCHEMA = """
        utility_account_id string, local_ts timestamp_ntz, usage_kwh double, is_error boolean, meter_id string,
        event_id bigint, is_event_window int, data_quality_flag string, source_file string
    """

    def __init__(self, store: DatasetStore):
        self.reads = AppendTable(
            store.spark,
            store.path("ingested_reads"),
            self.SCHEMA,
            _day_partition("local_ts"),
        )
        self.quarantine = AppendTable(
            store.spark, store.path("quarantined_reads"), _REJECTED_READ_SCHEMA
        )
        self.numbered = (self.reads, self.quarantine)

    def apply(self, raw_reads: DataFrame, version: int) -> None:
        """Append new reads and quarantine invalid ones."""
        validated = validate_reads(raw_reads)
        self.quarantine.commit(_filter_rejected(validated), version)
        detail_cols = [
            "meter_id",
            "event_id",
            "is_event_window",
            "data_quality_flag",
            "source_file",
        ]
        valid_reads = _filter_accepted(validated).select(
            *self.KEY, is_negative().alias("is_error"), *detail_cols
        )
        deduplicate = partial(
            first_per_key, keys=self.KEY, order=["source_file", "meter_id"]
        )
        self.reads.append_new(valid_reads, self.KEY, deduplicate, version)

    def read(self) -> DataFrame:
        """Return the ingested reads."""
        return self.reads.read()


class EventLoad:
    """Fleet load per event and 15-minute interval. Duplicate reads count once; corrections count as new reads."""

    KEY = (*METER_SLOT_KEYS, "usage_kwh")
    SCHEMA = "event_id bigint, window_start timestamp_ntz, read_count bigint, total_kwh double, avg_kw double"

    def __init__(self, store: DatasetStore):
        self.counted = AppendTable(
            store.spark,
            store.path("counted_reads"),
            f"{_SLOT_SCHEMA}, usage_kwh double",
            _day_partition("local_ts"),
        )
        self.load = MergeTable(store.spark, store.path("event_load"), self.SCHEMA)
        self.numbered = (self.counted, self.load)

    def apply(self, raw_reads: DataFrame, version: int) -> None:
        """Record which reads are new, then add only those to the totals."""
        valid_reads = (
            _filter_accepted(validate_reads(raw_reads))
            .filter(F.col("usage_kwh") >= 0)
            .select(*self.KEY)
        )
        self.counted.append_new(valid_reads, self.KEY, _deduplicate, version)
        self.load.merge(
            merges.to_load_increments(self.counted.written_by(version)),
            merges.total_load,
            version,
        )

    def read(self) -> DataFrame:
        """Return the current load totals."""
        return self.load.read()


class ReadCompleteness:
    """The number of reads received per meter and event, and when each set of reads became complete."""

    ARRIVALS_SCHEMA = f"{_SLOT_SCHEMA}, first_received_at timestamp_ntz, last_received_at timestamp_ntz"
    SCHEMA = """
        utility_account_id string, meter_id string, event_id bigint, slots_received bigint, slots_missing bigint,
        first_received_at timestamp_ntz, last_received_at timestamp_ntz, completed_at timestamp_ntz
    """

    def __init__(self, store: DatasetStore):
        self.arrivals = MergeTable(
            store.spark,
            store.path("slot_arrivals"),
            self.ARRIVALS_SCHEMA,
            event_partition(),
        )
        self.progress = MergeTable(
            store.spark, store.path("read_completeness"), self.SCHEMA, event_partition()
        )
        self.numbered = (self.arrivals, self.progress)

    def apply(self, raw_reads: DataFrame, version: int) -> None:
        """Record when each slot arrived, then recompute progress for the events affected by the batch."""
        arrivals = merges.to_slot_arrivals(_filter_accepted(validate_reads(raw_reads)))
        if partitions := self.arrivals.merge(arrivals, merges.arrival_spans, version):
            self.progress.commit(
                merges.compute_meter_progress(self.arrivals.read(partitions)),
                version,
                replacing=partitions,
            )

    def read(self) -> DataFrame:
        """Return the current progress per meter and event."""
        return self.progress.read()


class DeviceState:
    """The current state of every thermostat. Malformed responses go to ``quarantine``.

    A batch contains thermostats from across the fleet, so partitioning would not reduce the rows to rewrite.
    Instead, each batch appends one row per thermostat it contains, and each thermostat's few rows are merged on read.
    """

    SCHEMA = """
        device_id string, documents bigint, fetched_at timestamp_ntz, response_id bigint, position int,
        firmware_version string, connectivity_status string, battery_level int, last_seen timestamp_ntz
    """

    def __init__(self, store: DatasetStore):
        self.states = MergeTable(store.spark, store.path("device_state"), self.SCHEMA)
        self.quarantine = AppendTable(
            store.spark,
            store.path("quarantined_responses"),
            RAW_SCHEMAS["device_payloads"],
        )
        self.numbered = (self.states, self.quarantine)

    def apply(self, payloads: DataFrame, version: int) -> None:
        """Update the device state and quarantine malformed responses. Each response body is parsed once."""
        responses = (
            parse_responses(payloads)
            .withColumn("body", F.when(~is_valid_response(), F.col("body")))
            .persist()
        )
        try:
            self.quarantine.commit(
                responses.filter(~is_valid_response()).select(*payloads.columns),
                version,
            )
            state_updates = merges.to_state_versions(responses)
            if version % STATE_FOLD_BATCHES == 0:
                self.states.merge(state_updates, merges.latest_states, version)
            else:
                self.states.commit(merges.latest_states(state_updates), version)
        finally:
            responses.unpersist()

    def read(self) -> DataFrame:
        """Return the current state per thermostat."""
        return merges.latest_states(self.states.read()).drop("response_id", "position")


class LatestReads:
    """The latest version of each read. Rows with an incomplete key go to ``quarantine``."""

    SCHEMA = f"""
        {_SLOT_SCHEMA}, usage_kwh double, data_quality_flag string, is_event_window int, source_file string,
        received_at timestamp_ntz, first_received_at timestamp_ntz
    """

    def __init__(self, store: DatasetStore):
        self.reads = MergeTable(
            store.spark,
            store.path("latest_reads"),
            self.SCHEMA,
            _day_partition("local_ts"),
        )
        self.quarantine = MergeTable(
            store.spark,
            store.path("keyless_reads"),
            _REJECTED_READ_SCHEMA,
            _month_partition("received_at"),
        )
        self.numbered = ()

    def apply(self, raw_reads: DataFrame, _version: int | None = None) -> None:
        """Upsert new and corrected reads."""
        with working_space(self.reads.spark):
            validated = materialize(validate_reads(raw_reads), "screened-reads")
            self.quarantine.merge(_filter_rejected(validated), _deduplicate)
            self.reads.merge(
                merges.to_read_versions(_filter_accepted(validated)),
                merges.latest_reads,
            )

    def read(self) -> DataFrame:
        """Return the latest version of each read."""
        return self.reads.read()


class DeviceRuntime:
    """One row per thermostat and day, retained beyond the 30 days that a response covers."""

    SCHEMA = """
        device_id string, runtime_date date, runtime_minutes int, setpoint_delta_f double, mode string,
        responded_to_event boolean, fetched_at timestamp_ntz, response_id bigint, position int, entry int
    """

    def __init__(self, store: DatasetStore):
        self.days = MergeTable(
            store.spark,
            store.path("device_runtime"),
            self.SCHEMA,
            _month_partition("runtime_date"),
        )
        self.numbered = ()

    def apply(self, payloads: DataFrame, _version: int | None = None) -> None:
        """Upsert new and refetched daily runtime records. Each response body is parsed once."""
        with working_space(self.days.spark):
            runtime_updates = materialize(
                merges.to_runtime_versions(parse_responses(payloads)),
                "runtime-versions",
            )
            self.days.merge(runtime_updates, merges.latest_runtimes)

    def read(self) -> DataFrame:
        """Return the daily runtime per thermostat."""
        return self.days.read().drop("response_id", "position", "entry")


class GridDemand:
    """One row per market and day, seeded from the cache and updated from the grid-data service."""

    SCHEMA = """
        iso_market string, period date, demand_mwh double, avg_temperature_f double, origin string,
        fetched_at timestamp_ntz, response_id bigint
    """

    def __init__(self, store: DatasetStore):
        self.days = MergeTable(
            store.spark, store.path("merged_grid_demand"), self.SCHEMA
        )
        self.numbered = ()

    def apply_cache(self, grid: DataFrame) -> None:
        """Insert daily demand from the cleaned cache. Cached rows never overwrite rows from a response."""
        self.days.merge(merges.cache_to_demand_rows(grid), merges.latest_demand)

    def apply(self, responses: DataFrame, _version: int | None = None) -> None:
        """Upsert daily demand from parsed responses."""
        self.days.merge(
            merges.responses_to_demand_rows(responses), merges.latest_demand
        )

    def read(self) -> DataFrame:
        """Return the daily demand per market."""
        return self.days.read().drop("fetched_at", "response_id")
