"""Datasets shared across jobs, and how each is derived from the raw sources."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from peakledger.metering import METER_KEYS
from peakledger.operators import (
    baseline,
    crm,
    grid,
    linking,
    performance,
    reads,
    settlement,
    signups,
    telemetry,
    usage,
)
from peakledger.operators.baseline import HIGH_5_OF_10, BaselineRules
from peakledger.operators.keyed import HotKeys
from peakledger.plans.crm_copies import with_landed_crm
from peakledger.sources.files import MissingDataError
from peakledger.sources.history import HISTORY_INDEX, History, IndexedHistory
from peakledger.sources.raw import RawSources
from peakledger.sources.store import DatasetStore

# Names of the datasets written by a refresh.
GRID = "ingest_grid_demand"
SIGNUPS = "clean_portal_signups"
CUSTOMERS = "clean_crm_customers"
ENROLLMENTS = "clean_crm_enrollments"
TELEMETRY = "clean_device_telemetry"
READS = "clean_meter_reads"
PARTNERS = "crm_partners"
PROGRAMS = "crm_programs"
EVENTS = "dr_events"
MASTER = "build_event_master"
PERFORMANCE = "cbl_performance"

CLEAN_DATASETS = (
    GRID,
    SIGNUPS,
    CUSTOMERS,
    ENROLLMENTS,
    TELEMETRY,
    READS,
    PARTNERS,
    PROGRAMS,
    EVENTS,
)
ALL_DATASETS = (*CLEAN_DATASETS, MASTER, PERFORMANCE)

Inputs = str | RawSources


def open_inputs(spark: SparkSession, inputs: Inputs) -> RawSources:
    """Return ``RawSources`` for an input directory. An existing instance, e.g. with a database, is returned as is."""
    return inputs if isinstance(inputs, RawSources) else RawSources(spark, inputs)


class Tables:
    """Query plans for the shared datasets, each built lazily from the raw sources on first access."""

    def __init__(self, raw: RawSources, rules: BaselineRules = HIGH_5_OF_10):
        self.raw = raw
        self.rules = rules

    @cached_property
    def signups(self) -> DataFrame:
        """Cleaned sign-ups."""
        return signups.clean_signups(self.raw.read("portal_signups"))

    @cached_property
    def customers(self) -> DataFrame:
        """Customers with repaired account numbers. Other columns are not guaranteed to be cleaned."""
        return crm.repair_accounts(self.raw.read("crm_customers"))

    @cached_property
    def enrollments(self) -> DataFrame:
        """Cleaned enrollments."""
        return crm.clean_enrollments(self.raw.read("crm_enrollments"))

    @cached_property
    def partners(self) -> DataFrame:
        """The CRM partners table."""
        return self.raw.read(PARTNERS)

    @cached_property
    def programs(self) -> DataFrame:
        """The CRM programs table."""
        return self.raw.read(PROGRAMS)

    @cached_property
    def events(self) -> DataFrame:
        """The CRM events table."""
        return self.raw.read(EVENTS)

    @cached_property
    def responses(self) -> DataFrame:
        """Parsed thermostat API responses."""
        return telemetry.parse_responses(self.raw.read("device_payloads"))

    @cached_property
    def telemetry(self) -> DataFrame:
        """Flattened thermostat telemetry."""
        return telemetry.flatten_responses(self.responses)

    @cached_property
    def reads(self) -> DataFrame:
        """Cleaned event meter reads. UTC timestamps and completeness counts are not guaranteed to be included."""
        return reads.get_usable_reads(self.raw.read("meter_reads"))

    @cached_property
    def hot_meters(self) -> HotKeys:
        """Skewed meter keys with too many reads for one task. Counted on the raw files to avoid cleaning them twice."""
        return HotKeys.of(
            self.raw.read("meter_reads").dropna(subset=METER_KEYS), *METER_KEYS
        )

    @cached_property
    def history(self) -> History:
        """Historical meter reads, the input to :func:`peakledger.operators.reach.prune_history`."""
        return self.raw.read("meter_history")

    @cached_property
    def fetched_grid(self) -> DataFrame:
        """Daily records parsed from the grid API responses."""
        return grid.unpack_grid_responses(self.raw.read("grid_payloads"))

    @cached_property
    def grid(self) -> DataFrame:
        """Daily grid demand from the cache, falling back to the API responses if there is no cache."""
        if self.raw.has("grid_demand"):
            return grid.clean_grid(self.raw.read("grid_demand"))
        if not self.raw.has("grid_payloads") or self.fetched_grid.isEmpty():
            raise MissingDataError(
                "sources", ["grid_demand", "grid_payloads"], self.raw.folder
            )
        return self.fetched_grid.select(*grid.GRID_COLUMNS)

    @cached_property
    def event_context(self) -> DataFrame:
        """Events enriched with the grid conditions on the event date."""
        return grid.build_event_grid_context(
            self.events, grid.flag_peak_days(self.grid)
        )

    @cached_property
    def usage(self) -> DataFrame:
        """The simple baseline per account and event."""
        return usage.event_usage(self.reads)

    @cached_property
    def linked(self) -> DataFrame:
        """Sign-ups linked to CRM customers."""
        return linking.link_customers(self.signups, self.customers)

    @cached_property
    def current_enrollments(self) -> DataFrame:
        """Each customer's latest enrollment."""
        return crm.get_latest_enrollments(self.enrollments, self.programs)

    @cached_property
    def signup_master(self) -> DataFrame:
        """Sign-ups joined to their customer, enrollment, device, usage and event data."""
        devices_df = telemetry.aggregate_device_telemetry(self.telemetry)
        join_inputs = (
            self.current_enrollments,
            devices_df,
            self.usage,
            self.event_context,
        )
        return linking.signup_master(
            self.linked,
            *join_inputs,
            hot_serials=HotKeys.of(self.signups, "device_serial")
        )

    @cached_property
    def event_master(self) -> DataFrame:
        """One linked row per customer and event."""
        return linking.event_master(self.signup_master, self.reads)

    @cached_property
    def meter_events(self) -> DataFrame:
        """Each meter's events with their slots and lookback days."""
        slots_df = baseline.build_event_slots(self.reads, self.rules, self.hot_meters)
        return baseline.join_lookback_history(
            slots_df, self.history, self.events, self.rules
        )

    @cached_property
    def performance(self) -> DataFrame:
        """Load reduction per meter and event."""
        return performance.compute_meter_performance(self.meter_events, self.rules)

    @cached_property
    def statement(self) -> DataFrame:
        """The settlement statement for all reads."""
        return self.settle(self.reads)

    def settle(self, reads_df: DataFrame) -> DataFrame:
        """Compute the settlement for the given cleaned reads, joining on the raw CRM account numbers."""
        customers_df = self.raw.read("crm_customers")
        return settlement.settle(
            reads_df, customers_df, self.enrollments, self.programs, self.events
        )


def _stored_dataset_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.store.read(name))


class StoredTables(Tables):
    """The shared datasets, read from the output of a refresh instead of being recomputed.

    ``rules`` defaults to the rules used to compute the stored performance dataset.
    """

    def __init__(
        self, raw: RawSources, store: DatasetStore, rules: BaselineRules | None = None
    ):
        rules = rules or BaselineRules(**store.stamp(PERFORMANCE).get("settings", {}))
        super().__init__(with_landed_crm(raw, store), rules)
        self.store = store

    signups = _stored_dataset_property(SIGNUPS)
    customers = _stored_dataset_property(CUSTOMERS)
    enrollments = _stored_dataset_property(ENROLLMENTS)
    partners = _stored_dataset_property(PARTNERS)
    programs = _stored_dataset_property(PROGRAMS)
    events = _stored_dataset_property(EVENTS)
    telemetry = _stored_dataset_property(TELEMETRY)
    reads = _stored_dataset_property(READS)
    grid = _stored_dataset_property(GRID)
    event_master = _stored_dataset_property(MASTER)

    @cached_property
    def hot_meters(self) -> HotKeys:
        """Skewed meter keys with too many stored reads for one task."""
        return HotKeys.of(self.reads.dropna(subset=METER_KEYS), *METER_KEYS)

    @cached_property
    def history(self) -> History:
        """Historical meter reads, with the store's file index if one exists."""
        if self.store.has(HISTORY_INDEX):
            return IndexedHistory(self.raw, self.store.read(HISTORY_INDEX))
        return self.raw.read("meter_history")

    @cached_property
    def performance(self) -> DataFrame:
        """Load reduction per meter and event. Read from the store if the baseline rules match, otherwise recomputed."""
        stored_df = self.store.read(PERFORMANCE)
        if BaselineRules(**self.store.stamp(PERFORMANCE)["settings"]) == self.rules:
            return stored_df.drop(*performance.EVENT_TOTAL_COLUMNS)
        return performance.compute_meter_performance(self.meter_events, self.rules)


def open_tables(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules | None = None,
) -> Tables:
    """Return the shared datasets, backed by the refresh output in ``store_dir`` if given, otherwise by the raw inputs.

    ``rules`` defaults to the store's baseline rules, falling back to the standard rules.
    """
    raw = open_inputs(spark, inputs)
    if store_dir is None:
        return Tables(raw, rules or HIGH_5_OF_10)
    return StoredTables(raw, DatasetStore(spark, store_dir), rules)
