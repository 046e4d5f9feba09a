"""Scratch space on shared storage, so that intermediate results survive executor loss.

An operator cannot delete an intermediate table it writes, because the DataFrame it returns still reads from it.
Cleanup is therefore handled by the enclosing :func:`working_space`. Jobs that persist their output open one, so they
leave no temporary files behind. Tables written outside any such context are deleted when the application exits.
"""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache, partial

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from peakledger.sources.files import PARQUET_CODEC, join_path, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CREATION_LOCK = threading.Lock()
_current_scratch_dir: ContextVar[str | None] = ContextVar("working_space", default=None)
_application_scratch_dirs: dict[str, str] = {}


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="peakledger-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    with _CREATION_LOCK:
        return _get_local_temp_dir().name


def new_persistent_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for a result with no output directory. It is not cleaned up."""
    return join_path(get_shared_dir(spark), f"peakledger-{label}-{uuid.uuid4().hex}")


def _new_path_with_cleanup(
    spark: SparkSession, label: str
) -> tuple[str, Callable[[], object]]:
    """Return a unique path in the shared directory and a callback that deletes it."""
    path = new_persistent_path(spark, label)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return path, partial(file_system.delete, hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory that is deleted when the ``with`` block exits, even on error."""
    scratch_dir, cleanup = _new_path_with_cleanup(spark, label)
    try:
        yield scratch_dir
    finally:
        cleanup()


@contextmanager
def working_space(spark: SparkSession, label: str = "run") -> Iterator[None]:
    """Set the scratch directory for intermediate tables written inside the ``with`` block, and delete it on exit.

    DataFrames created in the block may read from those tables, so write or collect them before it exits.
    """
    with scratch_folder(spark, label) as scratch_dir:
        token = _current_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _current_scratch_dir.reset(token)


def get_current_scratch_dir() -> str | None:
    """Return the scratch directory of the innermost :func:`working_space`, or None if none is active."""
    return _current_scratch_dir.get()


def _get_application_scratch_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _application_scratch_dirs:
        scratch_dir, cleanup = _new_path_with_cleanup(spark, "application")

        @atexit.register
        def try_cleanup_at_exit() -> None:
            with suppress(Py4JError, ConnectionError):
                cleanup()

        _application_scratch_dirs.setdefault(shared_dir, scratch_dir)
    return _application_scratch_dirs[shared_dir]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for an intermediate table in the current scratch directory."""
    return join_path(
        get_current_scratch_dir() or _get_application_scratch_dir(spark),
        f"{label}-{uuid.uuid4().hex}",
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so it is computed once, with truncated lineage and a known size."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)
