"""How likely a meter is to respond to an event, by logistic regression on what was known the day before."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakledger.functions.columns import null_to_zero
from peakledger.functions.numbers import finite_or_null, round_half_up
from peakledger.metering import ACCOUNT_COL, METER_KEYS, METER_EVENT_KEYS
from peakledger.operators.keyed import salted_join
from peakledger.operators.signups import get_first_signup_per_account

# A record is weighed as if it began with this many average events, so that a short one says little.
PRIOR_EVENTS = 3
PRIOR_PARTNER_EVENTS = 50
TYPICAL_TEMPERATURE_F = 90

FEATURES = ("experience", "past_responses", "past_kw", "heat", "partner_lift")


def build_response_examples(
    performance: DataFrame, events: DataFrame, signups: DataFrame
) -> DataFrame:
    """Every measured meter event with its outcome, and with features that use only strictly earlier days."""
    earlier = (
        Window.partitionBy(*METER_KEYS)
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    weight = F.count("*").over(earlier) + PRIOR_EVENTS
    # The hyperbolic tangent keeps one spiked read from dominating a meter's record.
    records = performance.filter(F.isnotnull("avg_kw_reduced")).select(
        *METER_EVENT_KEYS,
        "event_date",
        "responded_flag",
        (F.count("*").over(earlier) / weight).alias("experience"),
        (F.count_if("responded_flag").over(earlier) / weight).alias("past_responses"),
        (null_to_zero(F.sum(F.tanh("avg_kw_reduced")).over(earlier)) / weight).alias(
            "past_kw"
        ),
    )
    partners = get_first_signup_per_account(signups).select(
        ACCOUNT_COL, F.lower("partner_name").alias("partner_name")
    )
    weather = events.select(
        "event_id",
        (finite_or_null("temperature_f") - TYPICAL_TEMPERATURE_F).alias("heat"),
    )
    examples = salted_join(records, partners, [ACCOUNT_COL], spread_by=["meter_id"])
    return examples.join(F.broadcast(weather), "event_id", "left").fillna({"heat": 0.0})


def score_responses(examples: DataFrame, cutoff: date) -> DataFrame:
    """The examples from ``cutoff`` on, each with the ``probability`` that a model of the earlier ones gives it.

    This runs jobs that read ``examples`` several times. Without both outcomes to learn from, every example gets
    the smoothed rate of the training set.
    """
    is_training = F.col("event_date") < cutoff
    count, responses = (
        examples.filter(is_training)
        .agg(F.count("*"), F.count_if("responded_flag"))
        .first()
    )
    rate = (responses + 1) / (count + 2)
    probability = F.lit(rate)
    if 0 < responses < count:
        lift = (F.count_if("responded_flag") - rate * F.count("*")) / (
            F.count("*") + PRIOR_PARTNER_EVENTS
        )
        partners = (
            examples.filter(is_training)
            .groupBy("partner_name")
            .agg(lift.alias("partner_lift"))
        )
        examples = salted_join(
            examples, partners, ["partner_name"], spread_by=METER_KEYS
        ).fillna({"partner_lift": 0.0})
        probability = _fit_probability_expr(examples.filter(is_training), count)
    return examples.filter(~is_training).select(
        *METER_EVENT_KEYS, "responded_flag", probability.alias("probability")
    )


def _fit_probability_expr(training: DataFrame, count: int) -> Column:
    """Fit the model and return it as a plain expression over the features."""
    labelled = training.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("responded_flag").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / count).fit(labelled)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray(), strict=True)
    )
    # Rounding hides the noise that the order of floating-point sums leaves in the coefficients.
    return round_half_up(1 / (1 + F.exp(-(model.intercept + sum(terms)))), 6)


def compute_forecast_error(
    scored: DataFrame, examples: DataFrame, cutoff: date
) -> DataFrame:
    """One row: the mean squared error of the probabilities, and that of always predicting the training rate."""
    outcome = F.col("responded_flag").cast("double")
    training_rate = (
        examples.filter(F.col("event_date") < cutoff).agg(F.avg(outcome)).scalar()
    )
    return scored.agg(
        F.count("*").alias("scored_examples"),
        F.avg((F.col("probability") - outcome) ** 2).alias("model_error"),
        F.avg((training_rate - outcome) ** 2).alias("constant_error"),
    )
