"""The output directory: named Parquet datasets that a run stages and then publishes atomically.

Each dataset has two directories, ``<name>/a`` and ``<name>/b``, and a small catalog points to the active one. A run
overwrites only inactive directories and commits by replacing the catalog. Readers see the complete previous run until
then, or if the run fails. No data is moved, so this also works on object stores, and at most two runs are retained.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from peakledger.sources.files import (
    PARQUET_CODEC,
    MissingDataError,
    join_path,
    commit_record,
    read_committed_record,
    get_overwrite_writer,
    read_record,
    write_record,
)
from peakledger.sources.scratch import new_persistent_path, working_space

# Write a header, escape quotes by doubling them as spreadsheets expect, and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

CATALOG = "_catalog"
ID_FILE = "_id.json"


class StaleDataError(RuntimeError):
    """Raised before a job starts, listing the datasets whose upstream inputs were rebuilt after they were written."""

    def __init__(self, names: Iterable[str], folder: str):
        self.names = list(names)
        super().__init__(
            f"Rebuild these datasets in {folder}, which stem from an earlier run: {', '.join(self.names)}"
        )


class ConcurrentModificationError(RuntimeError):
    """Raised when another run has replaced datasets since the store was opened, to avoid mixing data across runs."""

    def __init__(self, names: Iterable[str], folder: str):
        self.names = list(names)
        super().__init__(
            f"Another run has replaced these datasets in {folder}; start again: {', '.join(self.names)}"
        )


class DatasetStore:
    """A snapshot of the published datasets, taken on first access. ``folder`` defaults to a new shared directory.

    Reads are consistent with each other and stay valid through the next run, until the run after that begins.
    Each dataset supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_persistent_path(spark, "store")
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def stamps(self) -> dict[str, dict]:
        """Metadata per dataset: ``id``, ``folder``, ``schema``, ``settings`` and upstream ids (``made_from``)."""
        return self._catalog()["datasets"]

    def _catalog(self) -> dict:
        return read_committed_record(self.spark, self.path(CATALOG), {"datasets": {}})

    def path(self, name: str) -> str:
        """Return a path under the store's root directory."""
        return join_path(self.folder, name)

    def stamp(self, name: str) -> dict:
        """Return the dataset's catalog entry, or an empty dict if the dataset does not exist."""
        return self.stamps.get(name, {})

    def has(self, name: str) -> bool:
        """Return whether the dataset exists."""
        return name in self.stamps

    def require(self, names: Iterable[str]) -> None:
        """Raise an error listing all missing datasets or, if none are missing, all stale ones."""
        entries = {name: self.stamp(name) for name in names}
        if missing := [name for name, entry in entries.items() if not entry]:
            raise MissingDataError("datasets", missing, self.folder)
        stale = [
            name
            for name, entry in entries.items()
            if any(
                self.stamp(source).get("id") != source_id
                for source, source_id in entry["made_from"].items()
            )
        ]
        if stale:
            raise StaleDataError(stale, self.folder)

    def location(self, name: str) -> str:
        """Return the directory of the dataset's Parquet files, for tools that read them directly."""
        self.require([name])
        return self.path(self.stamp(name)["folder"])

    def _is_intact(self, name: str) -> bool:
        entry = self.stamp(name)
        return read_record(
            self.spark, join_path(self.folder, entry["folder"], ID_FILE)
        ) == {"id": entry["id"]}

    def read(self, name: str) -> DataFrame:
        """Read the dataset, preserving the original position and type of its partition columns."""
        location = self.location(name)
        entry = self.stamp(name)
        if entry["id"] not in self._opened:
            schema = StructType.fromJson(entry["schema"])
            rows = self.spark.read.schema(schema).parquet(location).select(schema.names)
            if not self._is_intact(name):
                raise ConcurrentModificationError([name], self.folder)
            self._opened[entry["id"]] = rows
        return self._opened[entry["id"]]

    @contextmanager
    def new_run(self) -> Iterator["Run"]:
        """Start a run whose writes are published atomically, and only if the ``with`` block succeeds.

        The run owns the block's intermediate tables. Its writes become visible in this store once published.
        """
        run = Run(self)
        with working_space(self.spark):
            yield run
            self.stamps = run.publish()

    def write(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Overwrite one dataset in its own run and return the stored result. See :meth:`Run.write` for the options."""
        with self.new_run() as run:
            return run.write(name, rows, **options)

    def write_report(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the dataset ``reports/<name>`` and return the stored result."""
        return self.write(join_path("reports", name), rows)


class Run(DatasetStore):
    """A transactional view of the store: the run's own writes on top of the snapshot taken when it began."""

    def __init__(self, store: DatasetStore):
        super().__init__(store.spark, store.folder)
        self._opened = store._opened
        self._before = dict(self.stamps)
        self._exports: dict[str, DataFrame] = {}

    @contextmanager
    def new_run(self) -> Iterator["Run"]:
        """Yield this run, so that nested runs join the enclosing one."""
        yield self

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[Column | str] = (),
        made_from: Sequence[str] = (),
        settings: Mapping[str, object] | None = None,
        dealt: bool = False,
    ) -> DataFrame:
        """Stage the dataset and return the stored result. Threads may write different datasets concurrently.

        ``partition_by`` creates one directory per value. ``cluster_by`` range-partitions the files, so that a filter
        on the first column can skip files by their statistics. This avoids small files at any cardinality, but scans
        ``rows`` twice, so they should be materialized or cached. Set ``dealt`` to skip the shuffle when the rows are
        already distributed across tasks by ``partition_by``.

        ``made_from`` lists the upstream datasets for staleness checks, and ``settings`` records the configuration used.
        """
        active_dir = self._before.get(name, {}).get("folder")
        entry = {
            "id": uuid.uuid4().hex,
            "folder": join_path(
                name, "b" if active_dir == join_path(name, "a") else "a"
            ),
            "schema": rows.schema.jsonValue(),
            "settings": settings,
            "made_from": {source: self.stamp(source)["id"] for source in made_from},
        }
        if cluster_by:
            rows = rows.repartitionByRange(*partition_by, *cluster_by)
        elif partition_by and not dealt:
            rows = rows.hint("rebalance", *partition_by)
        get_overwrite_writer(rows).partitionBy(*partition_by).parquet(
            self.path(entry["folder"]), compression=PARQUET_CODEC
        )
        write_record(
            self.spark,
            join_path(self.folder, entry["folder"], ID_FILE),
            {"id": entry["id"]},
        )
        self.stamps[name] = entry
        return self.read(name)

    def export_csv(self, name: str, rows: DataFrame) -> None:
        """Overwrite ``exports/<name>.csv`` once the run is published. The path is fixed for downstream systems."""
        self._exports[name] = rows

    def publish(self) -> dict[str, dict]:
        """Commit all staged datasets in a single catalog write and return the updated catalog entries.

        Datasets published by concurrent runs are preserved. If this run also wrote any of them, an error is raised.
        """
        staged = {
            name: entry
            for name, entry in self.stamps.items()
            if entry != self._before.get(name)
        }
        catalog = self._catalog()
        latest = catalog["datasets"]
        conflicts = [
            name
            for name in staged
            if latest.get(name) != self._before.get(name) or not self._is_intact(name)
        ]
        if conflicts:
            raise ConcurrentModificationError(conflicts, self.folder)
        commit_record(self.spark, self.path(CATALOG), catalog, datasets=latest | staged)
        for name, rows in self._exports.items():
            get_overwrite_writer(rows).csv(
                join_path(self.folder, "exports", f"{name}.csv"), **CSV_OPTIONS
            )
        return latest | staged
