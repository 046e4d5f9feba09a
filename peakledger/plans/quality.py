"""Data quality jobs for the sources and meter data."""

from pyspark.sql import DataFrame, SparkSession

from peakledger.operators import audits, checks, feeds, grid, read_quality
from peakledger.plans.tables import Inputs, open_tables
from peakledger.sources.schemas import CRM_TABLES


def audit_portal(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Audit the sign-up export, reporting its issues, what cleaning fixed and what needs review."""
    return audits.audit_signups(
        open_tables(spark, inputs, store_dir).raw.read("portal_signups")
    )


def audit_crm(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Audit the CRM for duplicate emails, short account numbers and nonstandard enrollment values."""
    return audits.audit_crm(
        *map(open_tables(spark, inputs, store_dir).raw.read, CRM_TABLES)
    )


def audit_devices(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Report requested and returned thermostats, malformed responses and missing data in device documents."""
    return audits.audit_devices(open_tables(spark, inputs, store_dir).responses)


def audit_reads(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Report duplicate, negative, estimated and incomplete meter reads, and UTC timestamps filled by cleaning."""
    return audits.audit_reads(
        open_tables(spark, inputs, store_dir).raw.read("meter_reads")
    )


def grid_coverage(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Summarize the dates and markets covered by the grid demand data."""
    return grid.summarize_grid_coverage(open_tables(spark, inputs, store_dir).grid)


def check_crm_constraints(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Validate the CRM exports against the database's key, not-null and program type constraints."""
    raw = open_tables(spark, inputs, store_dir).raw
    return checks.check_constraints({name: raw.read(name) for name in CRM_TABLES})


def read_completeness(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Count expected, received and missing reads per account, event and file."""
    return read_quality.compute_read_completeness(
        open_tables(spark, inputs, store_dir).reads
    )


def read_quality_by_file(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compute the rates of actual, estimated and missing reads per event file, flagging files for follow-up."""
    return read_quality.summarize_quality_by_file(
        open_tables(spark, inputs, store_dir).reads
    ).orderBy("event_id", "source_file")


def read_quality_by_event(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compute the rates of actual, estimated and missing reads per event, flagging events for follow-up."""
    return read_quality.summarize_quality_by_event(
        open_tables(spark, inputs, store_dir).reads
    ).orderBy("event_id")


def weakest_zones(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return the eight utility zones with the highest rate of estimated reads."""
    tables = open_tables(spark, inputs, store_dir)
    return read_quality.weakest_zones(tables.reads, tables.signups)


def missing_read_gaps(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Find gaps of consecutive missing 15-minute slots per meter and event, to re-request from the utility."""
    tables = open_tables(spark, inputs, store_dir)
    return read_quality.find_missing_read_gaps(
        tables.raw.read("meter_reads"), tables.events
    )


def reads_lost_to_dedupe(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Count legitimate reads dropped by deduplication because another meter on the account had the same usage."""
    return read_quality.count_reads_lost_to_dedupe(
        open_tables(spark, inputs, store_dir).raw.read("meter_reads")
    )


def meter_file_deliveries(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Report each meter file's delivery latency and its counts of new, corrected and duplicate reads."""
    deliveries = feeds.summarize_file_deliveries(
        open_tables(spark, inputs, store_dir).raw.read("meter_reads")
    )
    return deliveries.orderBy("received_at", "source_file")


def usage_spikes(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Detect high-usage outliers within each meter and event, for review before settlement."""
    return feeds.detect_usage_spikes(open_tables(spark, inputs, store_dir).reads)


def meter_time_zones(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Infer each meter's time zone from its reads, to find where missing UTC timestamps are filled incorrectly."""
    return feeds.infer_meter_time_zones(
        open_tables(spark, inputs, store_dir).raw.read("meter_reads")
    )


def reconcile_meter_feeds(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Report matching, mismatched and missing reads between event files and meter history, per meter and event."""
    tables = open_tables(spark, inputs, store_dir)
    return feeds.reconcile_feeds(tables.raw.read("meter_reads"), tables.history)
