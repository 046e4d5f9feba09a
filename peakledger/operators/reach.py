"""Reading only as much of the meter history as a calculation can use.

A calculation states its *needs*: rows of a meter, a ``first_day``, a ``last_day`` and a mask of ``hours``. Their days
fall into *seasons*, with unused stretches between them. Folders and files outside every season are not opened, and
other days, hours and meters are dropped in the task that scans them, before any shuffle.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.metering import METER_KEYS
from peakledger.operators.sieve import prefilter_by_keys
from peakledger.sources.history import DATE_PARTITION_COLUMN, History

# Up to this many ranges of days go to the scan. Beyond that, the shortest gaps between them are read too.
MAX_DATE_RANGES = 64

_ALL_HOURS_MASK = (1 << 24) - 1


class Season(NamedTuple):
    """The days from ``first`` to ``last``, counted from 1970, with a bit for each hour of the day that is in use."""

    first: int
    last: int
    hours: int

    def joined(self, later: "Season") -> "Season":
        """Both seasons and the days between them."""
        return Season(self.first, max(self.last, later.last), self.hours | later.hours)


def hour_mask(first_hour: Column, count: Column | int = 1) -> Column:
    """A bit for each of ``count`` hours of the day from ``first_hour`` on, going round midnight."""
    run = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.least(F.lit(count), F.lit(24)).cast("int"),
        )
        - 1
    )
    placed = F.call_function("shiftleft", run, first_hour.cast("int"))
    return placed.bitwiseOR(F.shiftright(placed, 24)).bitwiseAND(_ALL_HOURS_MASK)


def build_history_requirements(
    rows: DataFrame, first_time: Column, last_time: Column
) -> DataFrame:
    """The needs of rows that each use their meter's history between two times, both included."""
    first_day = first_time.cast("date")
    last_day = last_time.cast("date")
    count = (
        F.datediff(last_day, first_day) * 24
        + F.hour(last_time)
        - F.hour(first_time)
        + 1
    )
    hours = hour_mask(F.hour(first_time), count)
    return rows.select(
        *METER_KEYS,
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        hours.alias("hours")
    )


def merge_date_ranges(
    spans: Iterable[Season], most: int = MAX_DATE_RANGES
) -> list[Season]:
    """At most ``most`` disjoint seasons, in order, that cover all spans and as few other days as they can."""
    apart: list[Season] = []
    for span in sorted(spans):
        if apart and span.first <= apart[-1].last + 1:
            apart[-1] = apart[-1].joined(span)
        else:
            apart.append(span)
    widest_gaps = sorted(
        range(1, len(apart)),
        key=lambda after: apart[after - 1].last - apart[after].first,
    )
    cuts = sorted({0, *widest_gaps[: most - 1], len(apart)})
    return [reduce(Season.joined, apart[start:end]) for start, end in pairwise(cuts)]


def _in_date_range(season: Season, value: Column, kind: str) -> Column:
    start, end = (
        F.date_from_unix_date(F.lit(day)).cast(kind)
        for day in (season.first, season.last + 1)
    )
    return (value >= start) & (value < end)


def _in_any_date_range(
    seasons: Sequence[Season], test: Callable[[Season], Column]
) -> Column:
    return reduce(operator.or_, map(test, seasons), F.lit(False))


def prune_history(history: History, needs: DataFrame) -> DataFrame:
    """Every row of the history that meets one of the needs, and few others. Nothing is shuffled.

    This runs a job, which brings one row per first day to the driver, so that the seasons are constants of the
    scan. ``needs`` are read again afterwards, so they should be a stored table.
    """
    spans = (
        needs.dropna(subset=["first_day", "last_day", "hours"])
        .groupBy(F.unix_date("first_day"))
        .agg(F.unix_date(F.max("last_day")), F.bit_or("hours"), F.count("*"))
        .collect()
    )
    seasons = merge_date_ranges(
        Season(first, last, hours) for first, last, hours, _ in spans
    )

    in_season = _in_any_date_range(
        seasons,
        lambda season: _in_date_range(season, F.col(DATE_PARTITION_COLUMN), "date"),
    )
    if not isinstance(history, DataFrame):
        history = history.files_with(in_season)
    elif DATE_PARTITION_COLUMN in history.columns:
        history = history.filter(in_season)

    # A source cannot take a filter on the hour, so the ranges are also stated by themselves.
    time = F.col("interval_start_local")
    on_a_day = _in_any_date_range(
        seasons, lambda season: _in_date_range(season, time, "timestamp_ntz")
    )
    at_an_hour = _in_any_date_range(
        seasons,
        lambda season: _in_date_range(season, time, "timestamp_ntz")
        & (F.bit_get(F.lit(season.hours), F.hour(time)) == 1),
    )
    return prefilter_by_keys(
        history.filter(on_a_day & at_an_hour),
        needs,
        METER_KEYS,
        wanted_rows=sum(span[-1] for span in spans),
    )
