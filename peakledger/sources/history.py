"""Date-based file pruning for the meter history.

Spark reports a filter on a ``timestamp_ntz`` column as pushed down, but its Parquet reader skips no data for it.
Pruning by date therefore needs metadata from outside the files, in one of two forms:

- The feed is partitioned into directories such as ``interval_date=2024-07-20``, each with exactly that day's reads.
- The store has an index of the dates in each file. Indexing does not copy the history and scans each file only once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.sources.raw import RawSources
from peakledger.sources.scratch import materialize
from peakledger.sources.store import DatasetStore

SOURCE = "meter_history"
DATE_PARTITION_COLUMN = "interval_date"
HISTORY_INDEX = "meter_history_index"


@dataclass(frozen=True)
class IndexedHistory:
    """The meter history, with an ``index`` of the dates in each file."""

    raw: RawSources
    index: DataFrame

    def files_with(self, date_predicate: Column) -> DataFrame:
        """Read all rows from files with at least one date that matches the predicate on ``DATE_PARTITION_COLUMN``.

        Files added or modified since indexing are also read, so a stale index never drops rows.
        """
        match_counts_df = self.index.groupBy("file").agg(
            F.count_if(date_predicate).alias("wanted_days")
        )
        files_df = self.raw.files(SOURCE).join(
            match_counts_df.filter(F.col("wanted_days") == 0), "file", "left_anti"
        )
        return self.raw.read_files(SOURCE, files_df)


History = DataFrame | IndexedHistory


def update_history_index(raw: RawSources, store: DatasetStore) -> DataFrame:
    """Update the index of ``read_count`` per ``file`` and date, scanning only timestamps in new or modified files."""
    with store.new_run() as run:
        all_files_df = new_files_df = materialize(raw.files(SOURCE), "history-files")
        if run.has(HISTORY_INDEX):
            new_files_df = all_files_df.join(
                run.read(HISTORY_INDEX), "file", "left_anti"
            )
        date_col = (
            F.col("interval_start_local").cast("date").alias(DATE_PARTITION_COLUMN)
        )
        counts_df = (
            raw.read_files(SOURCE, new_files_df, with_uri=True)
            .groupBy("uri", date_col)
            .agg(F.count("*").alias("read_count"))
        )
        index_df = new_files_df.join(counts_df, "uri", "left").select(
            "file", DATE_PARTITION_COLUMN, "read_count"
        )
        if run.has(HISTORY_INDEX):
            index_df = index_df.union(
                run.read(HISTORY_INDEX).join(all_files_df, "file", "left_semi")
            )
        return run.write(HISTORY_INDEX, index_df)
