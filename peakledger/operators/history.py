"""Monitoring metrics and load models built from historical meter reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null, null_to_zero
from peakledger.functions.numbers import is_valid_usage
from peakledger.metering import ACCOUNT_COL, METER_KEYS, SLOTS_PER_HOUR
from peakledger.operators.crm import exclude_event_days
from peakledger.operators.keyed import salted_join
from peakledger.operators.profiles import filter_valid_history
from peakledger.operators.signups import get_first_signup_per_account
from peakledger.sources.scratch import materialize

USAGE_PERCENTILES = (10, 50, 90, 99)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14

MIN_MODEL_DAYS = 10
MIN_TEMPERATURE_SPAN_F = 0.001
MILD_TEMPERATURE_F = 75


def compute_usage_quantiles(history: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return the valid read count and approximate usage percentiles per day and hour."""
    read_ts = F.col("interval_start_local")
    fractions = [percentile / 100 for percentile in USAGE_PERCENTILES]
    quantiles = F.percentile_approx("usage_kwh", fractions, round(1 / rank_error))
    return (
        history.filter(read_ts.isNotNull() & is_valid_usage("usage_kwh"))
        .groupBy(
            read_ts.cast("date").alias("read_date"), F.hour(read_ts).alias("read_hour")
        )
        .agg(
            F.count("*").alias("read_count"),
            *(
                quantiles[index].alias(f"p{percentile}_kwh")
                for index, percentile in enumerate(USAGE_PERCENTILES)
            ),
        )
    )


def _build_hll_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of a string column. Values are hashed because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), SKETCH_BITS
    )


def estimate_reporting_meters(history: DataFrame) -> DataFrame:
    """Return daily read counts, approximate distinct meters and accounts, and a rolling 7-day meter estimate.

    The 7-day estimate is a union of daily sketches, so the history is scanned only once.
    """
    daily_sketches = (
        history.filter(all_not_null("meter_id", "interval_start_local"))
        .groupBy(F.col("interval_start_local").cast("date").alias("day"))
        .agg(
            F.count("*").alias("reads"),
            _build_hll_sketch("meter_id").alias("meters"),
            _build_hll_sketch(ACCOUNT_COL).alias("accounts"),
        )
    )

    def get_read_date_value(value: Column) -> Column:
        return F.max(F.when(F.col("day") == F.col("read_date"), value))

    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .withColumn("read_date", F.date_add("day", "days_later"))
        .groupBy("read_date")
        .agg(
            get_read_date_value(F.col("reads")).alias("read_count"),
            get_read_date_value(F.hll_sketch_estimate("meters")).alias("meters"),
            null_to_zero(get_read_date_value(F.hll_sketch_estimate("accounts"))).alias(
                "accounts"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("meters_7d"),
        )
        .filter(F.isnotnull("read_count"))
    )


def weather_load_models(
    history: DataFrame, events: DataFrame, signups: DataFrame, grid: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of each meter's daily mean load on market temperature, excluding event days.

    A steep slope indicates a home with a high cooling load. The fit uses built-in aggregates, so it needs no
    Python UDF. Daily loads are materialized to scratch storage because the salted join reads them twice.
    """
    daily_loads = (
        exclude_event_days(filter_valid_history(history), events)
        .groupBy(*METER_KEYS, "day")
        .agg((F.avg("usage_kwh") * SLOTS_PER_HOUR).alias("kw"))
    )
    daily_loads = materialize(daily_loads, "daily-loads")

    account_markets = get_first_signup_per_account(signups).select(
        ACCOUNT_COL, "iso_market"
    )
    weather = (
        grid.filter(F.isnotnull("avg_temperature_f"))
        .groupBy("iso_market", F.col("period").alias("day"))
        .agg(F.avg("avg_temperature_f").alias("degrees"))
    )
    slope = F.try_divide(F.covar_pop("kw", "degrees"), F.var_pop("degrees"))
    residual_variance = F.var_pop("kw") - slope * F.covar_pop("kw", "degrees")
    models = (
        salted_join(
            daily_loads, account_markets, [ACCOUNT_COL], "inner", spread_by=["meter_id"]
        )
        .join(F.broadcast(weather), ["iso_market", "day"])
        .groupBy(*METER_KEYS)
        .agg(
            F.count("*").alias("days_used"),
            slope.alias("kw_per_degree"),
            (F.avg("kw") + slope * (MILD_TEMPERATURE_F - F.avg("degrees"))).alias(
                "kw_at_75f"
            ),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse_kw"),
            (F.max("degrees") - F.min("degrees")).alias("span"),
        )
    )
    return models.filter(
        (F.col("days_used") >= MIN_MODEL_DAYS)
        & (F.col("span") > MIN_TEMPERATURE_SPAN_F)
    ).drop("span")
