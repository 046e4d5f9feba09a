"""File listing and small JSON record I/O on any Hadoop-compatible file system: local, HDFS or an object store."""

import json
import re
from collections.abc import Iterable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# IDs, names and coordinates are too high-cardinality for dictionary encoding, so their size depends on the codec.
PARQUET_CODEC = "zstd"


class MissingDataError(FileNotFoundError):
    """Raised before a job starts, listing all required inputs that are missing."""

    def __init__(self, kind: str, names: Iterable[str], folder: str):
        self.names = list(names)
        super().__init__(f"Missing {kind} in {folder}: {', '.join(self.names)}")


def join_path(folder: str, *names: str) -> str:
    """Append the path segments ``names`` to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    return len(_glob_statuses(spark, pattern)) > 0


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def list_file_fingerprints(spark: SparkSession, path: str) -> list[str]:
    """Return sorted fingerprints (path, size and modification time) for a file or all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = file_system.listFiles(hadoop_path, True)
    fingerprints = []
    while statuses.hasNext():
        status = statuses.next()
        fingerprints.append(
            f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
        )
    return sorted(fingerprints)


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small JSON record, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()


def read_record(spark: SparkSession, path: str) -> dict | None:
    """Read a record written by :func:`write_record`. Return None if the file is missing or partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def read_committed_record(spark: SparkSession, path_prefix: str, default: dict) -> dict:
    """Return the latest record written by :func:`commit_record`, or ``default`` if none, with its ``commits`` count."""
    versions = (read_record(spark, f"{path_prefix}-{slot}.json") for slot in (0, 1))
    return max(
        filter(None, versions),
        key=lambda record: record["commits"],
        default={"commits": 0, **default},
    )


def commit_record(
    spark: SparkSession, path_prefix: str, record: dict, **changes: object
) -> None:
    """Commit a new record version. Writes alternate between two files, so an interrupted write leaves one intact."""
    commit_count = record["commits"] + 1
    write_record(
        spark,
        f"{path_prefix}-{commit_count % 2}.json",
        {**record, **changes, "commits": commit_count},
    )


def get_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole target and adds a ``_SUCCESS`` marker, regardless of cluster defaults."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
