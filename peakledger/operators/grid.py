"""Daily grid demand, peak-day detection and grid context for events.

These tables have one row per market and day, so they do not grow with the fleet.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peakledger.functions.columns import all_not_null, null_to_false
from peakledger.functions.dates import parse_iso_date
from peakledger.functions.documents import parse_body
from peakledger.functions.numbers import decimal_number, finite_or_null
from peakledger.functions.text import empty_to_null, trimmed
from peakledger.sources.schemas import GRID_RESPONSE_SCHEMA

MARKET_DAY_KEY = ("iso_market", "period")
GRID_COLUMNS = ("period", "iso_market", "region", "demand_mwh", "avg_temperature_f")
PEAK_QUANTILE = 0.9
SUMMER = (date(2024, 6, 1), date(2024, 9, 30))


def clean_grid(demand_cache: DataFrame) -> DataFrame:
    """Parse dates in the demand cache and replace empty or non-finite values with null. No rows are dropped."""
    return demand_cache.withColumns(
        {
            "period": parse_iso_date("period"),
            "iso_market": empty_to_null("iso_market"),
            "region": empty_to_null("region"),
            "demand_mwh": finite_or_null("demand_mwh"),
            "avg_temperature_f": finite_or_null("avg_temperature_f"),
        }
    )


def unpack_grid_responses(payloads: DataFrame) -> DataFrame:
    """Explode responses into one row per reported day, with the cache columns plus response ID and fetch time.

    Failed responses produce no rows.
    """
    body = parse_body("body", StructType.fromDDL(GRID_RESPONSE_SCHEMA))
    return payloads.withColumn("day", F.explode(body["response"]["data"])).select(
        parse_iso_date("day.period").alias("period"),
        "iso_market",
        F.col("iso_market").alias("region"),
        decimal_number(trimmed("day.value")).alias("demand_mwh"),
        F.lit(None).cast("double").alias("avg_temperature_f"),
        "response_id",
        "fetched_at",
    )


def flag_peak_days(
    grid: DataFrame,
    quantile: float = PEAK_QUANTILE,
    season: tuple[date, date] | None = SUMMER,
) -> DataFrame:
    """Return mean demand per market and day, flagging days when demand reached the market's seasonal ``quantile``.

    If ``season`` is None, the threshold is computed over all of the market's rows.
    """
    season_grid = (
        grid if season is None else grid.filter(F.col("period").between(*season))
    )
    thresholds = season_grid.groupBy("iso_market").agg(
        F.percentile("demand_mwh", quantile).alias("peak_threshold")
    )
    daily_demand = (
        grid.filter(all_not_null(*MARKET_DAY_KEY))
        .groupBy(*MARKET_DAY_KEY)
        .agg(
            F.avg("demand_mwh").alias("demand_mwh"),
            F.max("demand_mwh").alias("highest"),
        )
    )
    is_peak = null_to_false(F.col("highest") >= F.col("peak_threshold"))
    return daily_demand.join(thresholds, "iso_market", "left").select(
        *MARKET_DAY_KEY, "demand_mwh", "peak_threshold", is_peak.alias("is_peak")
    )


def build_event_grid_context(events: DataFrame, peaks: DataFrame) -> DataFrame:
    """Enrich each event with that day's demand and peak flag, and the mean demand across its market's events."""
    event_dates = events.select(
        "event_id", parse_iso_date("event_date").alias("period"), "iso_market"
    )
    return event_dates.join(peaks, list(MARKET_DAY_KEY), "left").select(
        "event_id",
        F.col("period").alias("event_date"),
        "iso_market",
        F.col("demand_mwh").alias("grid_demand_at_event_mwh"),
        "is_peak",
        F.avg("demand_mwh")
        .over(Window.partitionBy("iso_market"))
        .alias("market_mean_demand_mwh"),
    )


def compute_peak_event_share(
    events: DataFrame, grid: DataFrame, quantile: float = PEAK_QUANTILE
) -> DataFrame:
    """Return one row with total and peak-day event counts, using peak thresholds computed across all seasons."""
    context = build_event_grid_context(
        events, flag_peak_days(grid, quantile, season=None)
    )
    return context.agg(
        F.count("*").alias("total_events"), F.count_if("is_peak").alias("peak_events")
    )


def summarize_grid_coverage(grid: DataFrame) -> DataFrame:
    """Return one row with the row count, the date range and the markets in alphabetical order."""
    return grid.agg(
        F.count("*").alias("row_count"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.array_join(F.sort_array(F.collect_set("iso_market")), ", ").alias("markets"),
    )
