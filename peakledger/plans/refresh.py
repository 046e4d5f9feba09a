"""Jobs that write datasets: the full refresh, its individual stages and per-source cleaning.

Jobs write to ``store_dir`` or, if it is omitted, to a new directory under the cluster's shared checkpoint directory,
and return their output as read back from there. Each job is a single atomic run: it publishes all of its output or
none, and leaves no intermediate tables behind.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.functions.columns import looked_up
from peakledger.operators import audits, checks
from peakledger.operators.baseline import HIGH_5_OF_10, BaselineRules
from peakledger.operators.grid import GRID_COLUMNS
from peakledger.operators.reshape import count_rows_per_table
from peakledger.plans import stages
from peakledger.plans.crm_copies import with_landed_crm
from peakledger.plans.tables import (
    ALL_DATASETS,
    CLEAN_DATASETS,
    CUSTOMERS,
    ENROLLMENTS,
    EVENTS,
    GRID,
    MASTER,
    PERFORMANCE,
    READS,
    SIGNUPS,
    TELEMETRY,
    Inputs,
    StoredTables,
    Tables,
    open_inputs,
)
from peakledger.sources.history import DATE_PARTITION_COLUMN, update_history_index
from peakledger.sources.schemas import CRM_TABLES
from peakledger.sources.store import DatasetStore


def _rebuild_dataset(
    spark: SparkSession, inputs: Inputs, store_dir: str | None, name: str
) -> DataFrame:
    store = DatasetStore(spark, store_dir)
    stages.refresh(open_inputs(spark, inputs), store, [name])
    return store.read(name)


def load_or_build_tables(
    spark: SparkSession, inputs: Inputs, store_dir: str | None, needed: Sequence[str]
) -> StoredTables:
    """Load the datasets in ``store_dir``, requiring all of ``needed``. If ``store_dir`` is None, build them first."""
    raw = open_inputs(spark, inputs)
    store = DatasetStore(spark, store_dir)
    if store_dir is None:
        stages.refresh(raw, store, needed)
    store.require(needed)
    return StoredTables(raw, store)


def refresh_all_stages(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Rebuild all eleven datasets through the cleaning, linking and baseline stages, and return their row counts.

    Each stage's elapsed time is logged and written to the ``stage_times`` report.
    """
    with DatasetStore(spark, store_dir).new_run() as run:
        durations = stages.refresh(open_inputs(spark, inputs), run, rules=rules)
        timings = spark.range(0, 1, 1, 1).withColumns(
            {stage: F.lit(elapsed) for stage, elapsed in durations.items()}
        )
        run.write_report(
            "stage_times", timings.unpivot([], list(durations), "stage", "seconds")
        )
    counts = count_rows_per_table(
        {name: run.read(name) for name in ALL_DATASETS}, "dataset"
    )
    return counts.select(
        "dataset",
        looked_up("dataset", stages.STAGE_BY_DATASET).alias("stage"),
        "row_count",
    )


def clean_all_sources(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Clean all five sources into nine datasets, then write and return a combined data quality report.

    Cleaning and audits share one listing of the input files, so the report describes exactly what was written.
    """
    raw = open_inputs(spark, inputs)
    raw.require(
        ["portal_signups", *CRM_TABLES, "device_payloads", "meter_reads", "grid_demand"]
    )
    with DatasetStore(spark, store_dir).new_run() as run:
        stages.refresh(raw, run, CLEAN_DATASETS)
        report = (
            audits.audit_signups(raw.read("portal_signups"))
            .union(audits.audit_crm(*map(with_landed_crm(raw, run).read, CRM_TABLES)))
            .union(run.read("reports/device_audit"))
            .union(audits.audit_reads(raw.read("meter_reads")))
            .union(audits.audit_grid(run.read(GRID)))
        )
        return run.write_report("data_quality", report)


def ingest_grid_demand(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Write daily grid demand as a dataset and as CSV, using the cache if present and landed responses otherwise."""
    return _rebuild_dataset(spark, inputs, store_dir, GRID)


def ingest_grid_payloads(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Build the demand cache and dataset from landed responses, and return each row with its source response.

    Raises ``ValueError`` if no response contains data, leaving existing output unchanged.
    """
    daily_demand = Tables(open_inputs(spark, inputs)).fetched_grid
    if daily_demand.isEmpty():
        raise ValueError("No response of the grid-data service holds any data")
    with DatasetStore(spark, store_dir).new_run() as run:
        daily_demand = run.write_report("grid_responses", daily_demand)
        run.export_csv(
            "grid_demand", run.write(GRID, daily_demand.select(*GRID_COLUMNS))
        )
    return daily_demand


def clean_portal_signups(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Write deduplicated partner sign-ups with normalized dates, statuses, serial numbers and flags."""
    return _rebuild_dataset(spark, inputs, store_dir, SIGNUPS)


def clean_crm_customers(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Write CRM customers with duplicate emails flagged and short account numbers repaired."""
    return _rebuild_dataset(spark, inputs, store_dir, CUSTOMERS)


def clean_crm_enrollments(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Write CRM enrollments with pledges converted to kW and enrollment timestamps to UTC dates."""
    return _rebuild_dataset(spark, inputs, store_dir, ENROLLMENTS)


def clean_device_telemetry(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Write thermostat service responses flattened to rows per device and day, and log how many were malformed."""
    return _rebuild_dataset(spark, inputs, store_dir, TELEMETRY)


def clean_meter_reads(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Write deduplicated reads from the event files, with UTC timestamps, error flags and completeness counts."""
    return _rebuild_dataset(spark, inputs, store_dir, READS)


def build_event_master(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Link the cleaned datasets and write one row per customer and event, along with linkage reports.

    The cleaned datasets must exist in ``store_dir``. If it is omitted, the sources are cleaned first.
    """
    tables = load_or_build_tables(
        spark, inputs, store_dir, stages.DATASET_DEPENDENCIES[MASTER]
    )
    stages.link_stage(tables.raw, tables.store)
    return tables.store.read(MASTER)


def cbl_performance(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Write each meter's reduction against its customer baseline, with event totals and a per-event report.

    The cleaned reads and events must exist in ``store_dir``. If it is omitted, they are built first.
    """
    tables = load_or_build_tables(
        spark, inputs, store_dir, stages.DATASET_DEPENDENCIES[PERFORMANCE]
    )
    stages.baseline_stage(tables.raw, tables.store, rules)
    return tables.store.read(PERFORMANCE)


def check_outputs(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Validate the datasets in ``store_dir`` against eight invariants. If it is omitted, build them first."""
    tables = load_or_build_tables(
        spark,
        inputs,
        store_dir,
        (SIGNUPS, CUSTOMERS, READS, EVENTS, MASTER, PERFORMANCE),
    )
    return checks.check_outputs(
        tables.signups,
        tables.reads,
        tables.linked,
        tables.event_master,
        tables.performance,
        tables.events,
    )


def publish_staging_tables(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Register the stored sign-ups and reads and the five raw CRM tables as temp views, and return their row counts.

    Existing views with the same names are replaced. If ``store_dir`` is omitted, sign-ups and reads are cleaned first.
    """
    tables = load_or_build_tables(spark, inputs, store_dir, (SIGNUPS, READS))
    views = {"enrollment_clean": tables.signups, "interval_clean": tables.reads}
    views.update((name, tables.raw.read(name)) for name in CRM_TABLES)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return count_rows_per_table(
        {name: spark.table(name) for name in views}, "table_name"
    )


def index_meter_history(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Index the dates in each meter history file, so baseline jobs can skip files they do not need.

    Run this once per store, unless the history is partitioned by date. Each refresh then updates the index
    incrementally, scanning only new files. Returns read counts per day; reads without a timestamp have a null day.
    """
    index = update_history_index(
        open_inputs(spark, inputs), DatasetStore(spark, store_dir)
    )
    daily_counts = (
        index.filter(F.isnotnull("read_count"))
        .groupBy(DATE_PARTITION_COLUMN)
        .agg(F.sum("read_count").alias("read_count"))
    )
    return daily_counts.orderBy(DATE_PARTITION_COLUMN)
