"""Jobs that monitor the meter feeds and model which customers to dispatch for events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peakledger.operators import history, load_shapes, propensity
from peakledger.plans.stages import log_report
from peakledger.plans.tables import Inputs, open_tables
from peakledger.sources.scratch import materialize
from peakledger.sources.store import DatasetStore

# Default cutoff: events on or after this date are scored, and earlier ones are used for training.
SCORING_START = date(2024, 8, 1)


def approx_usage_quantiles(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of 15-minute usage per day and hour, for setting validation thresholds."""
    return history.compute_usage_quantiles(
        open_tables(spark, inputs, store_dir).raw.read("meter_history")
    )


def approx_reporting_meters(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct meters reporting per day and trailing week, to detect feed outages."""
    return history.estimate_reporting_meters(
        open_tables(spark, inputs, store_dir).raw.read("meter_history")
    )


def weather_load_models(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression of afternoon load on daily temperature per meter, to find the highest cooling loads."""
    tables = open_tables(spark, inputs, store_dir)
    return history.weather_load_models(
        tables.raw.read("meter_history"), tables.events, tables.signups, tables.grid
    )


def load_shape_clusters(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Cluster meters into four afternoon load shapes, to decide which to dispatch at each hour."""
    tables = open_tables(spark, inputs, store_dir)
    return load_shapes.cluster_shapes(
        load_shapes.compute_afternoon_shapes(tables.raw.read("meter_history"))
    )


def response_propensity(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    as_of: date = SCORING_START,
) -> DataFrame:
    """Score each meter's propensity to respond to events on or after ``as_of``, training on earlier events.

    The forecast error on the scored events is written to the ``propensity_error`` report and logged.
    """
    tables = open_tables(spark, inputs, store_dir)
    with DatasetStore(spark, store_dir).new_run() as run:
        performance = materialize(tables.performance, "meter-performance")
        examples = materialize(
            propensity.build_response_examples(
                performance, tables.events, tables.signups
            ),
            "examples",
        )
        predictions = run.write_report(
            "response_propensity", propensity.score_responses(examples, as_of)
        )
        error = run.write_report(
            "propensity_error",
            propensity.compute_forecast_error(predictions, examples, as_of),
        )
    log_report("Forecast error", error)
    return predictions
