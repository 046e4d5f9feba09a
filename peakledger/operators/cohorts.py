"""Narrowing every dataset to a cohort of sign-ups."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.metering import ACCOUNT_COL
from peakledger.operators.keyed import skew_join
from peakledger.operators.sieve import semi_join_on_keys
from peakledger.sources.scratch import materialize


@dataclass(frozen=True)
class Cohort:
    """A choice of sign-ups. An empty list or an absent date does not filter. Both dates are included."""

    markets: Sequence[str] = ()
    zones: Sequence[str] = ()
    partners: Sequence[str] = ()
    first_day: date | None = None
    last_day: date | None = None

    def in_segment(self) -> Column:
        """Whether a row's market, zone and partner are all chosen."""
        return (
            _matches_selection("iso_market", self.markets)
            & _matches_selection("utility_zone", self.zones)
            & _matches_selection("partner_name", self.partners)
        )

    def in_period(self, day: str) -> Column:
        """Whether the column ``day`` lies in the cohort's dates."""
        after_start = (
            F.lit(True) if self.first_day is None else F.col(day) >= self.first_day
        )
        before_end = (
            F.lit(True) if self.last_day is None else F.col(day) <= self.last_day
        )
        return after_start & before_end


class CohortTables(NamedTuple):
    """The datasets that a cohort narrows."""

    signups: DataFrame
    master: DataFrame
    reads: DataFrame
    telemetry: DataFrame
    grid: DataFrame
    events: DataFrame
    performance: DataFrame


def _matches_selection(name: str, chosen: Sequence[str]) -> Column:
    return F.col(name).isin(*chosen) if chosen else F.lit(True)


def filter_cohort(signups: DataFrame, cohort: Cohort) -> DataFrame:
    """The cohort's sign-ups."""
    return signups.filter(cohort.in_segment() & cohort.in_period("enrollment_date"))


def get_filter_options(
    signups: DataFrame, programs: DataFrame, markets: Sequence[str] = ()
) -> DataFrame:
    """The zones that can be chosen within ``markets``, each with the earliest and latest of all enrollment dates."""
    zones = (
        programs.filter(_matches_selection("iso_market", markets))
        .select("iso_market", "utility_name")
        .distinct()
    )
    bounds = signups.agg(
        F.array(F.min("enrollment_date"), F.max("enrollment_date"))
    ).scalar()
    return zones.select(
        "iso_market",
        F.col("utility_name").alias("utility_zone"),
        bounds[0].alias("min_enrollment_date"),
        bounds[1].alias("max_enrollment_date"),
    )


def propagate_cohort(tables: CohortTables, cohort: Cohort) -> CohortTables:
    """The same tables with only the rows that concern the cohort. No row is changed or multiplied.

    Reads and performance follow the cohort's accounts, and telemetry its serials. Events are those of the chosen
    markets in which the cohort was measured, or all of them if it never was. Rows are kept or dropped where they
    are read. A landlord's account and a placeholder serial are dealt to many tasks. This runs jobs, which write
    keys to the working space.
    """
    signups = filter_cohort(tables.signups, cohort)
    telemetry = tables.telemetry
    accounts = materialize(signups.select(ACCOUNT_COL).distinct(), "cohort-accounts")
    serials = materialize(
        signups.select(F.col("device_serial").alias("device_id")).distinct(),
        "cohort-serials",
    )
    in_markets = _matches_selection("iso_market", cohort.markets)

    market_events = tables.events.filter(in_markets)
    measured = semi_join_on_keys(tables.performance, accounts, spread_by=["meter_id"])
    measured_events = measured.select(
        "event_id", F.lit(True).alias("was_measured")
    ).distinct()
    never_measured = measured_events.agg(F.count("*")).scalar() == 0
    events = market_events.join(measured_events, "event_id", "left").filter(
        F.col("was_measured") | never_measured
    )
    may_be_in_period = F.isnull("enrolled_date") | cohort.in_period("enrolled_date")
    return CohortTables(
        signups=signups,
        master=tables.master.filter(cohort.in_segment() & may_be_in_period),
        reads=semi_join_on_keys(
            tables.reads, accounts, spread_by=["meter_id", "local_ts"]
        ),
        telemetry=semi_join_on_keys(telemetry, serials, spread_by=telemetry.columns),
        grid=tables.grid.filter(in_markets),
        events=events.select(*tables.events.columns),
        performance=skew_join(
            measured,
            F.broadcast(market_events.select("event_id")),
            ["event_id"],
            "left_semi",
        ),
    )
