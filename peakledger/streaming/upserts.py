"""Batch jobs that upsert a source into a persistent table.

Reruns with the same ``store_dir`` are idempotent. Jobs on growing sources are incremental and merge only new files.
"""

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.operators.reads import get_usable_reads
from peakledger.plans.tables import Inputs, Tables, open_inputs
from peakledger.sources.files import join_path
from peakledger.sources.raw import RawSources
from peakledger.sources.scratch import materialize, working_space
from peakledger.sources.store import DatasetStore
from peakledger.sources.versioned import AppendTable
from peakledger.streaming.ledgers import DeviceRuntime, GridDemand, LatestReads
from peakledger.streaming.read_index import ReadIndex
from peakledger.streaming.statements import StatementLedger

# A backlog is merged in this many batches, so that a failure loses at most one batch of work.
BACKLOG_STEPS = 3

# Default issue time of the initial statement. Files received after it are treated as late.
FIRST_STATEMENT_TIME = datetime(2024, 8, 25)


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def split_into_batches(
    rows: DataFrame, arrival_col: str, num_batches: int = BACKLOG_STEPS
) -> Iterator[DataFrame]:
    """Split the rows into ``num_batches`` equal time ranges of the non-null ``arrival_col``, oldest first."""
    min_ts, max_ts = rows.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts is not None and min_ts < max_ts:
        for batch_number in range(1, num_batches):
            cutoff = _timestamp_literal(
                min_ts + (max_ts - min_ts) * batch_number / num_batches
            )
            yield rows.filter(F.col(arrival_col) < cutoff)
            rows = rows.filter(F.col(arrival_col) >= cutoff)
    yield rows


def _process_new_files(
    raw: RawSources, source: str, process: Callable[[DataFrame], None], table_dir: str
) -> None:
    """Call ``process`` on the rows of any files not yet merged into the table in ``table_dir``. No others are read.

    Files are identified by path, size and modification time, so a replaced export counts as new. They are marked as
    merged last, so after a failure they are reprocessed, which is idempotent.
    """
    merged_files = AppendTable(
        raw.spark, join_path(table_dir, "merged_files"), "file string"
    )
    with working_space(raw.spark):
        new_files = materialize(
            raw.files(source).join(merged_files.read(), "file", "left_anti"),
            "new-files",
        )
        if not new_files.isEmpty():
            process(raw.read_files(source, new_files))
            merged_files.commit(new_files.select("file"))
            merged_files.fold()


def _make_batched_merge(
    merge: Callable[[DataFrame], None], arrival_col: str
) -> Callable[[DataFrame], None]:
    def merge_backlog(rows: DataFrame) -> None:
        # Materialize to re-split the rows by size. Caching would keep the source's splits, however much they expand.
        for batch_df in split_into_batches(materialize(rows, "backlog"), arrival_col):
            merge(batch_df)

    return merge_backlog


def upsert_resubmitted_reads(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Merge late and corrected meter files into a table that holds the latest version of each read."""
    raw = open_inputs(spark, inputs)
    table = LatestReads(DatasetStore(spark, store_dir))
    _process_new_files(
        raw,
        "meter_reads",
        _make_batched_merge(table.apply, "received_at"),
        table.reads.folder,
    )
    return table.read()


def upsert_device_runtime(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Merge the thermostats' overlapping 30-day histories into a table with one row per device and day."""
    raw = open_inputs(spark, inputs)
    table = DeviceRuntime(DatasetStore(spark, store_dir))
    _process_new_files(
        raw,
        "device_payloads",
        _make_batched_merge(table.apply, "fetched_at"),
        table.days.folder,
    )
    return table.read()


def merge_grid_payloads(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Refresh the cached grid demand with fetched responses, inserting new days and updating existing ones."""
    tables = Tables(open_inputs(spark, inputs))
    table = GridDemand(DatasetStore(spark, store_dir))
    table.apply_cache(tables.grid)
    table.apply(tables.fetched_grid)
    return table.read()


def resettle_late_files(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    first_issue: datetime = FIRST_STATEMENT_TIME,
) -> DataFrame:
    """Update the stored settlement statement with late meter files, and return all its adjustments.

    If no statement exists yet, one is first issued from the files received before ``first_issue``. A revision scans
    only the new files and those containing reads for the same accounts on the days of the affected events.
    """
    tables = Tables(open_inputs(spark, inputs))
    store = DatasetStore(spark, store_dir)
    index = ReadIndex(tables.raw, store.path("meter_reads_index"))
    ledger = StatementLedger(
        store, index, lambda reads: tables.settle(get_usable_reads(reads))
    )

    def settle_new_reads(new_reads: DataFrame) -> None:
        if not ledger.is_issued():
            ledger.issue(
                new_reads.filter(F.col("received_at") < _timestamp_literal(first_issue))
            )
        ledger.revise(new_reads)

    _process_new_files(
        tables.raw, "meter_reads", settle_new_reads, ledger.statement.folder
    )
    return ledger.adjustments.read()
