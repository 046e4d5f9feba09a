"""Streaming jobs. Each processes the files that have arrived since its last run and returns its output table.

With the same ``store_dir``, a job resumes from its checkpoint. Use :func:`start_ledger_stream` for a long-running one.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peakledger.plans.tables import Inputs, open_inputs
from peakledger.sources.files import join_path, read_record
from peakledger.sources.store import DatasetStore
from peakledger.sources.versioned import VersionedTable
from peakledger.streaming.ledgers import (
    DeviceState,
    EventLoad,
    IngestedReads,
    ReadCompleteness,
)

# Maximum input size per micro-batch. It bounds how much is reprocessed after a restart.
MAX_BATCH_BYTES = 64 * 2**30


class Ledger(Protocol):
    """A persistent sink that applies each versioned batch exactly once."""

    numbered: Sequence[VersionedTable]

    def apply(self, batch_df: DataFrame, version: int, /) -> None: ...

    def read(self) -> DataFrame: ...


def start_ledger_stream(
    stream_df: DataFrame, ledger: Ledger, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Write a stream to a ledger at a trigger interval such as ``"5 minutes"``, or by default until it has caught up.

    The stream fails before processing any input if the ledger's tables were built from another checkpoint, or if an
    existing checkpoint is reused with new tables.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = read_record(
            stream_df.sparkSession, join_path(checkpoint_dir, "metadata")
        )["id"]
        for table in ledger.numbered:
            table.claim(stream_id, batch_id)
        # A ledger writes several tables, so cache the batch to read its files only once.
        batch_df.persist()
        try:
            ledger.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def _process_available_input(
    spark: SparkSession, inputs: Inputs, store_dir: str | None, source: str, kind: type
) -> DataFrame:
    store = DatasetStore(spark, store_dir)
    ledger = kind(store)
    stream_df = open_inputs(spark, inputs).stream(source, MAX_BATCH_BYTES)
    start_ledger_stream(
        stream_df, ledger, join_path(store.folder, "checkpoints", kind.__name__)
    ).awaitTermination()
    return ledger.read()


def stream_meter_ingest(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Ingest meter files as they arrive, deduplicating reads and quarantining invalid rows."""
    return _process_available_input(
        spark, inputs, store_dir, "meter_reads", IngestedReads
    )


def stream_event_load(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Update the fleet load per event and 15-minute interval as meter files arrive."""
    return _process_available_input(spark, inputs, store_dir, "meter_reads", EventLoad)


def stream_read_completeness(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Track, as files arrive, which meters have reported all reads for an event and when they became complete."""
    return _process_available_input(
        spark, inputs, store_dir, "meter_reads", ReadCompleteness
    )


def stream_device_state(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of every thermostat as bulk responses arrive."""
    return _process_available_input(
        spark, inputs, store_dir, "device_payloads", DeviceState
    )
