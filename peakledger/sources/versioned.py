"""Crash-safe, versioned Parquet tables that are updated one batch at a time.

Each batch writes only the affected partitions, to ``version=<n>/part=<p>``, so its cost scales with the batch rather
than the table. A manifest tracks the directories that hold current rows, so old versions never need to be listed.
A version is committed once it is in the manifest; an uncommitted one is invisible and is overwritten by the next
attempt. Each table supports one writer at a time, and its versions increase monotonically.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.sources.files import (
    join_path,
    commit_record,
    read_committed_record,
    matching,
    get_overwrite_writer,
    read_record,
    write_record,
)

# A partition of an append table is compacted when it spans more than this many directories.
MAX_FOLDERS = 5


class CheckpointMismatchError(RuntimeError):
    """Raised before a stream processes any input, if its checkpoint does not match its tables."""


class VersionedTable:
    """A versioned table. ``partition`` maps a row's key to a non-null, low-cardinality integer, such as its day.

    If it is omitted, all rows go to partition 0, which may still contain many files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition = partition

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        return self._manifest()["next_version"]

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows."""
        if self.partition is None:
            return {0}
        return {part for (part,) in rows.select(self.partition).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table's current rows, optionally restricted to the given partitions."""
        current = self._manifest()["current"]
        paths = [
            self._path(version, part)
            for version, part in current
            if partitions is None or part in partitions
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def commit(
        self,
        rows: DataFrame,
        version: int | None = None,
        replacing: Collection[int] = (),
    ) -> None:
        """Commit the rows as a new version, overwriting the partitions in ``replacing``.

        A committed version is never rewritten, so replays are no-ops.
        """
        manifest = self._manifest()
        version = manifest["next_version"] if version is None else version
        if version >= manifest["next_version"]:
            self._write(
                rows, version, replacing, {**manifest, "next_version": version + 1}
            )

    def _write(
        self,
        rows: DataFrame,
        version: int | str,
        replacing: Collection[int],
        manifest: dict,
    ) -> None:
        if self.partition is None:
            output_df = rows.withColumn("part", F.lit(0))
        else:
            # Rebalance to keep the file count per partition low while still splitting large partitions across tasks.
            output_df = rows.withColumn("part", self.partition).hint(
                "rebalance", "part"
            )
        get_overwrite_writer(output_df).partitionBy("part").parquet(
            join_path(self.folder, f"version={version}")
        )

        retained = [
            (prior_version, part)
            for prior_version, part in manifest["current"]
            if part not in replacing
        ]
        written = [
            (version, int(path.rpartition("=")[2]))
            for path in matching(self.spark, self._path(version, "*"))
        ]
        commit_record(
            self.spark,
            join_path(self.folder, "_manifest"),
            manifest,
            current=retained + written,
        )

    def written_by(self, version: int) -> DataFrame:
        """Read the rows written by one committed version."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(join_path(self.folder, f"version={version}"))
            .drop("part")
        )

    def claim(self, stream_id: str, batch_id: int) -> None:
        """Bind a new table to the stream whose batch ids serve as its versions, and reject any other stream.

        A new checkpoint restarts at batch 0, so an existing table would skip its batches as replays. An existing
        checkpoint would never resend already processed files to a new table.
        """
        owner_path = join_path(self.folder, "_stream.json")
        owner = read_record(self.spark, owner_path)
        if owner is None and batch_id == self.next_version() == 0:
            write_record(self.spark, owner_path, {"id": stream_id})
        elif owner != {"id": stream_id}:
            raise CheckpointMismatchError(
                f"The table {self.folder} was not built from this stream's checkpoint. "
                "Restore the two together, or start again with a new checkpoint and a new store."
            )

    def superseded(self) -> list[str]:
        """List directories the manifest no longer references. A retention job may delete them once readers finish."""
        manifest = self._manifest()
        current = {
            f"version={version}/part={part}" for version, part in manifest["current"]
        }
        version_globs = (
            f"{{{version},{version}-folded}}"
            for version in range(manifest["next_version"])
        )
        committed = (
            matching(self.spark, self._path(version, "*")) for version in version_globs
        )
        return [
            path
            for paths in committed
            for path in paths
            if "/".join(path.split("/")[-2:]) not in current
        ]

    def _path(self, version: int | str, part: int | str) -> str:
        return join_path(self.folder, f"version={version}", f"part={part}")

    def _manifest(self) -> dict:
        return read_committed_record(
            self.spark,
            join_path(self.folder, "_manifest"),
            {"next_version": 0, "current": []},
        )


class MergeTable(VersionedTable):
    """A copy-on-write table in which each merge rewrites the affected partitions."""

    def merge(
        self,
        batch_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> set[int]:
        """Merge a batch into the table and return the affected partitions.

        ``combine`` reduces the existing and incoming rows, which have the same columns, to one row per key.
        """
        partitions = self.parts_of(batch_df)
        if partitions:
            self.commit(
                combine(batch_df.unionByName(self.read(partitions))),
                version,
                replacing=partitions,
            )
        return partitions


class AppendTable(VersionedTable):
    """A table to which each batch appends rows."""

    def append_new(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Append the rows whose key is not in the table yet, using null-safe equality.

        ``deduplicate`` reduces the incoming rows to one per key.
        """
        incoming = deduplicate(batch_df)
        if self.next_version() > 0:
            existing = self.read(self.parts_of(batch_df))
            incoming = incoming.join(
                existing,
                [incoming[key].eqNullSafe(existing[key]) for key in keys],
                "left_anti",
            )
        self.commit(incoming, version)
        self.fold()

    def fold(self) -> None:
        """Compact each partition with too many directories into one, to limit how many a batch has to read."""
        manifest = self._manifest()
        dir_counts = Counter(part for _, part in manifest["current"])
        if fragmented := {
            part for part, count in dir_counts.items() if count > MAX_FOLDERS
        }:
            rows = (
                self.read(fragmented).hint("rebalance")
                if self.partition is None
                else self.read(fragmented)
            )
            self._write(
                rows, f"{manifest['next_version'] - 1}-folded", fragmented, manifest
            )
