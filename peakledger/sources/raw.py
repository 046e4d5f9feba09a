"""Access by name to the raw sources in the input directory, stored as landed files or Parquet exports."""

import copy
import hashlib
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.sources import landed
from peakledger.sources.database import CrmDatabase
from peakledger.sources.files import (
    MissingDataError,
    join_path,
    exists,
    list_file_fingerprints,
    escape_glob,
)
from peakledger.sources.schemas import CRM_TABLES, RAW_SCHEMAS
from peakledger.sources.scratch import materialize, get_current_scratch_dir

# Sources whose CSV exports contain line breaks within values.
MULTI_LINE_SOURCES = (*CRM_TABLES, "reviewed_notes")


class FileSource(NamedTuple):
    """A file source's read function, its path within the input directory, and an optional glob within that path."""

    read: Callable[[landed.Reader, str | list[str]], DataFrame]
    path: str
    pattern: str | None = None


def _csv_source(name: str, multi_line: bool = False) -> FileSource:
    return FileSource(
        partial(landed.read_csv, schema=RAW_SCHEMAS[name], multi_line=multi_line),
        f"{name}.csv",
    )


FILE_SOURCES = {
    "portal_signups": _csv_source("portal_signups"),
    **{name: _csv_source(name, multi_line=True) for name in MULTI_LINE_SOURCES},
    "device_payloads": FileSource(
        landed.read_device_responses, "device_payloads", landed.RESPONSE_FILE_GLOB
    ),
    "meter_reads": FileSource(
        landed.read_meter_files, "meter_reads", landed.METER_FILE_GLOB
    ),
    "meter_history": _csv_source("meter_history"),
    "grid_demand": _csv_source("grid_demand"),
    "grid_payloads": FileSource(
        landed.read_grid_responses, "grid_payloads", f"*/{landed.RESPONSE_FILE_GLOB}"
    ),
}


class RawSources:
    """Reads each source from ``<folder>/<name>.parquet`` if it exists, otherwise from its landed files.

    A source's files are listed once, so all steps of a run see the same snapshot even as new files arrive.
    If ``crm`` is given, the five CRM tables are read from that database instead. Sources that are expensive to rescan
    are staged as Parquet in the scratch directory on first read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, crm: CrmDatabase | None = None
    ):
        self.spark = spark
        self.folder = str(folder)
        self.crm = crm
        self._id = uuid.uuid4().hex
        self._opened: dict[str, DataFrame] = {}
        self._copies: Mapping[str, DataFrame] = {}
        self._landed: dict[tuple[str, str | None], DataFrame] = {}
        self._landing = threading.Lock()

    def has(self, name: str) -> bool:
        """Return whether the source is available in any format."""
        return (
            name in self._opened
            or self._in_database(name)
            or self._is_exported(name)
            or self._has_landed(name)
        )

    def require(self, names: Iterable[str]) -> None:
        """Raise ``MissingDataError`` listing all missing sources, if there are any."""
        if missing := [name for name in names if not self.has(name)]:
            raise MissingDataError("sources", missing, self.folder)

    def read(self, name: str) -> DataFrame:
        """Read the source with its declared schema."""
        if name in self._copies:
            return self._copies[name]
        if self.needs_landing(name):
            with self._landing:
                if (cache_key := (name, get_current_scratch_dir())) not in self._landed:
                    self._landed[cache_key] = materialize(self.original(name), name)
                return self._landed[cache_key]
        if name not in self._opened:
            self._opened.setdefault(name, self.original(name))
        return self._opened[name]

    def needs_landing(self, name: str) -> bool:
        """Return whether the source needs staging because each scan queries a database or parses unsplittable files."""
        if self._in_database(name):
            return True
        return (
            name in MULTI_LINE_SOURCES
            and not self._is_exported(name)
            and self._has_landed(name)
        )

    def edition(self, name: str) -> dict[str, str]:
        """Return a version for detecting stale staged copies: a file listing hash, or this instance's ID for a database."""
        if self._in_database(name):
            return {"database_view": self._id}
        fingerprints = list_file_fingerprints(
            self.spark, join_path(self.folder, FILE_SOURCES[name].path)
        )
        return {"files": hashlib.sha256("\n".join(fingerprints).encode()).hexdigest()}

    def with_copies(self, copies: Mapping[str, DataFrame]) -> "RawSources":
        """Return a shallow copy of this instance that reads the given sources from their staged copies."""
        sources = copy.copy(self)
        sources._copies = {**copies, **self._copies}
        return sources

    def files(self, name: str) -> DataFrame:
        """List the source's files without opening them, as ``path``, ``uri`` and ``file`` columns.

        ``file`` is a fingerprint that includes the size and modification time, so an overwritten file counts as new.
        """
        self.require([name])
        reader, (_, path, pattern) = (
            self.spark.read.format("binaryFile"),
            FILE_SOURCES[name],
        )
        if self._is_exported(name):
            path = f"{name}.parquet"
        elif pattern:
            file_glob = pattern.rpartition("/")[2]
            reader = reader.options(
                pathGlobFilter=file_glob,
                recursiveFileLookup=file_glob == landed.RESPONSE_FILE_GLOB,
            )
        uri = F.col("_metadata.file_path")
        modified_ms = F.unix_millis("_metadata.file_modification_time")
        fingerprint = F.concat_ws(" ", uri, "_metadata.file_size", modified_ms)
        files_df = reader.load(join_path(self.folder, path)).select(
            "path", uri.alias("uri"), fingerprint.alias("file")
        )
        return files_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def read_files(
        self, name: str, files_df: DataFrame, with_uri: bool = False
    ) -> DataFrame:
        """Read a subset of the source's :meth:`files`. Only the paths are collected to the driver, to plan the scan."""
        paths = [escape_glob(path) for (path,) in files_df.select("path").collect()]
        if not paths:
            return self.spark.createDataFrame(
                [], RAW_SCHEMAS[name] + ", uri string" * with_uri
            ).limit(0)
        if self._is_exported(name):
            df = self.spark.read.schema(RAW_SCHEMAS[name]).parquet(*paths)
        else:
            df = FILE_SOURCES[name].read(self.spark.read, paths)
        return df.withColumn("uri", F.col("_metadata.file_path")) if with_uri else df

    def stream(self, name: str, max_batch_bytes: int) -> DataFrame:
        """Stream the source's existing and new files in micro-batches of about ``max_batch_bytes``.

        The source directory must exist, but may be empty.
        """
        # By default, Spark ignores files over a week older than the newest one, which could skip copied files.
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
        )
        if self._is_exported(name):
            # The export may be a single file, which a streaming source accepts only as a glob.
            return reader.schema(RAW_SCHEMAS[name]).parquet(
                join_path(self.folder, f"{name}.{{parquet}}")
            )
        path = join_path(self.folder, FILE_SOURCES[name].path)
        if not exists(self.spark, path):
            raise MissingDataError("sources", [name], self.folder)
        return FILE_SOURCES[name].read(reader, path)

    def original(self, name: str) -> DataFrame:
        """Read the source's current data directly, bypassing cached listings and staged copies."""
        if self._in_database(name):
            return self.crm.read(self.spark, name)
        if self._is_exported(name):
            return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(
                join_path(self.folder, f"{name}.parquet")
            )
        self.require([name])
        return FILE_SOURCES[name].read(
            self.spark.read, join_path(self.folder, FILE_SOURCES[name].path)
        )

    def _in_database(self, name: str) -> bool:
        return self.crm is not None and name in CRM_TABLES

    def _is_exported(self, name: str) -> bool:
        return exists(self.spark, join_path(self.folder, f"{name}.parquet"))

    def _has_landed(self, name: str) -> bool:
        _, path, pattern = FILE_SOURCES[name]
        return exists(
            self.spark,
            (
                join_path(self.folder, path, pattern)
                if pattern
                else join_path(self.folder, path)
            ),
        )
