"""Readers for landed files: CSV exports, utility event files and saved API responses.

Each accepts ``spark.read`` or ``spark.readStream``, so batch and streaming jobs share the same schema.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from peakledger.functions.dates import from_epoch_seconds
from peakledger.sources.schemas import METER_FILE_SCHEMA

Reader = DataFrameReader | DataStreamReader

METER_FILE_GLOB = "interval_event_*.csv"
RESPONSE_FILE_GLOB = "*.json"


def read_csv(
    reader: Reader, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files whose header must match the schema's columns in order. Malformed values become null.

    ``multi_line`` allows line breaks inside quoted values but makes files unsplittable, so export large tables as a
    directory of several files. Rows are rebalanced right after the scan, so downstream work is parallel either way.
    """
    df = reader.schema(schema).csv(
        path, header=True, enforceSchema=False, escape='"', multiLine=multi_line
    )
    return df.hint("rebalance") if multi_line else df


def read_meter_files(reader: Reader, folder: str) -> DataFrame:
    """Read meter event files, tagging each row with its file's base name and UTC arrival time."""
    df = read_csv(
        reader.option("pathGlobFilter", METER_FILE_GLOB), folder, METER_FILE_SCHEMA
    )
    return df.withColumns({"source_file": _path_part(-1), "received_at": _landed_at()})


def read_device_responses(reader: Reader, folder: str) -> DataFrame:
    """Read one row per saved bulk response. Bodies stay unparsed so malformed ones can be counted and quarantined."""
    return _read_responses(reader, folder).select(
        F.xxhash64(_path_part(-1)).alias("response_id"),
        _landed_at().alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_grid_responses(reader: Reader, folder: str) -> DataFrame:
    """Read one row per saved grid API response, taking the market from the file's parent directory name."""
    return _read_responses(reader, folder).select(
        F.xxhash64(_path_part(-2), _path_part(-1)).alias("response_id"),
        _path_part(-2).alias("iso_market"),
        _landed_at().alias("fetched_at"),
        F.col("value").alias("body"),
    )


def _read_responses(reader: Reader, folder: str) -> DataFrame:
    return reader.text(
        folder,
        wholetext=True,
        pathGlobFilter=RESPONSE_FILE_GLOB,
        recursiveFileLookup=True,
    )


def _path_part(position: int) -> Column:
    """Return one URL-decoded segment of the file's URI, preserving literal plus signs."""
    segment = F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(position))
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def _landed_at() -> Column:
    return from_epoch_seconds(F.unix_seconds("_metadata.file_modification_time"))
