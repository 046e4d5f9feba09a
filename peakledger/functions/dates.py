"""Strict date and timestamp parsers, and calendar arithmetic.

All timestamps are ``timestamp_ntz``. Spark's ``date_format``, ``timestamp_diff`` and ``timestamp_seconds`` depend
on the session time zone, so they are avoided here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peakledger.functions.columns import ColumnOrName, column, null_to_zero
from peakledger.functions.text import matches, trimmed

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_US_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"
_TIME = r"\d\d:\d\d:\d\d"
_OFFSET = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"

# The epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def minute_interval(minutes: Column | int) -> Column:
    """Return a wall-clock interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in exact ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return F.when(matches(text, _ISO_DATE), column(text).try_cast("date"))


def portal_date(text: ColumnOrName) -> Column:
    """Trim and parse a ``yyyy-MM-dd`` or ``M/d/yyyy`` date, returning null if it is invalid."""
    text = trimmed(text)
    year_first = F.regexp_replace(text, _US_DATE, "$3-$1-$2")
    return F.when(matches(text, f"{_ISO_DATE}|{_US_DATE}"), year_first.try_cast("date"))


def utc_date(text: ColumnOrName) -> Column:
    """Trim and parse an ISO date with optional time and offset, returning its UTC date or null if it is invalid."""
    text = trimmed(text)
    local_ts = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset_minutes = (
        F.substring(text, 20, 6).try_cast("interval hour to minute").cast("int")
    )
    is_valid_format = matches(text, rf"{_ISO_DATE}(?:[T ]{_TIME}(?:{_OFFSET})?)?")
    return F.when(
        is_valid_format,
        (local_ts - minute_interval(null_to_zero(offset_minutes))).cast("date"),
    )


def wall_clock(text: ColumnOrName) -> Column:
    """Parse a timestamp in exact ``yyyy-MM-dd HH:mm:ss`` format, returning null if it is invalid."""
    return F.when(
        matches(text, f"{_ISO_DATE} {_TIME}"), column(text).try_cast("timestamp_ntz")
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp. Values outside the years 1 to 9999, such as milliseconds, give null."""
    utc_ts = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=column(seconds)
    )
    return F.when(column(seconds).between(*_EPOCH_RANGE), utc_ts)


def local_to_utc(local_ts: ColumnOrName, time_zone: Column) -> Column:
    """Convert a local timestamp to UTC, returning null if a DST transition makes it nonexistent or ambiguous.

    Spark resolves such timestamps with the offset from before the transition. They are therefore exactly those for
    which adding one hour in local time does not add one hour in UTC.
    """
    utc_ts = F.convert_timezone(time_zone, F.lit("UTC"), column(local_ts))
    next_hour_utc_ts = F.convert_timezone(
        time_zone, F.lit("UTC"), column(local_ts) + minute_interval(60)
    )
    return F.when(next_hour_utc_ts - utc_ts == minute_interval(60), utc_ts)


def minute_of_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def slot_label(minute: ColumnOrName) -> Column:
    """Format a minute of the day as ``HH:mm``."""
    parts = (F.floor(column(minute) / 60), column(minute) % 60)
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def slot_minute(label: ColumnOrName) -> Column:
    """Convert an ``HH:mm`` label to a minute of the day."""
    return F.substring(label, 1, 2).cast("int") * 60 + F.substring(label, 4, 2).cast(
        "int"
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the given day."""
    return F.date_sub(day, F.weekday(day))


def week_label(day: ColumnOrName) -> Column:
    """Return a label such as ``2024-W07``. Week 01 starts on the year's first Monday and earlier days are week 00."""
    week = F.floor((F.dayofyear(day) + 6 - F.weekday(day)) / 7)
    return F.format_string("%04d-W%02d", F.year(day), week)
