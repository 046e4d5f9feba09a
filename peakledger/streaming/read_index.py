"""A file index for finding the earlier meter reads affected by a late file, without scanning files for other days.

A statement line is computed from an account's reads for one event. Which of those pass cleaning depends on the
account's other reads with the same timestamps, even for other events. A late read can therefore change the lines of
every event for which its account has reads that day, and recomputing them needs all the account's reads on their days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.metering import ACCOUNT_COL, ACCOUNT_EVENT_KEYS
from peakledger.operators.keyed import lookup_join
from peakledger.operators.reads import normalize_reads
from peakledger.sources.raw import RawSources
from peakledger.sources.scratch import materialize
from peakledger.sources.versioned import AppendTable

SOURCE = "meter_reads"
INDEX_SCHEMA = "file string, utility_account_id string, event_id bigint, day string"
_ACCOUNT_DAY = [ACCOUNT_COL, "day"]


def _read_date() -> Column:
    """Extract the raw date string. Duplicates of a read share it even if their time is missing or malformed."""
    return F.coalesce(
        F.substring("interval_start_local", 1, len("yyyy-MM-dd")), F.lit("")
    ).alias("day")


class ReadIndex:
    """An index of the accounts, events and days in each meter file. Files are indexed once, and reads are not copied.

    An account has one entry per file, event and day, so accounts with many meters, such as landlords, cause no skew.
    """

    def __init__(self, raw: RawSources, folder: str):
        self.raw = raw
        self.entries = AppendTable(raw.spark, folder, INDEX_SCHEMA)

    def update(self) -> None:
        """Index new and replaced files. Each gets a placeholder row of nulls, so empty files are tracked too."""
        indexed_files = self.entries.read().select("file").distinct()
        new_files = materialize(
            self.raw.files(SOURCE).join(indexed_files, "file", "left_anti"),
            "unindexed-files",
        )
        if new_files.isEmpty():
            return
        reads = normalize_reads(self.raw.read_files(SOURCE, new_files, with_uri=True))
        keys = reads.select("uri", *ACCOUNT_EVENT_KEYS, _read_date()).distinct()
        entries = lookup_join(
            keys,
            new_files.select("uri", "file"),
            ["uri"],
            "inner",
            spread_by=[ACCOUNT_COL],
        ).drop("uri")
        self.entries.commit(
            entries.unionByName(new_files.select("file"), allowMissingColumns=True)
        )
        self.entries.fold()

    def touched_by(self, late_reads: DataFrame) -> DataFrame:
        """Return the account-event pairs whose cleaned reads these raw reads can affect. Index their files first."""
        days = normalize_reads(late_reads).select(ACCOUNT_COL, _read_date()).distinct()
        return (
            self.entries.read()
            .join(days, _ACCOUNT_DAY, "left_semi")
            .select(*ACCOUNT_EVENT_KEYS)
            .dropna()
            .distinct()
        )

    def reads_behind(self, account_events: DataFrame) -> DataFrame:
        """Return the raw rows of all files containing reads for these account-event pairs, or possible duplicates."""
        entries = self.entries.read()
        days = entries.join(
            account_events, list(ACCOUNT_EVENT_KEYS), "left_semi"
        ).select(*_ACCOUNT_DAY)
        required_files = (
            entries.join(days, _ACCOUNT_DAY, "left_semi").select("file").distinct()
        )
        return self.raw.read_files(
            SOURCE, self.raw.files(SOURCE).join(required_files, "file", "left_semi")
        )
