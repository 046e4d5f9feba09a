"""Incentives estimated from the customer baseline, using the mean rate across all programs and floored at zero.

These are planning estimates and are not expected to match the statement from :mod:`peakledger.operators.settlement`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakledger.functions.columns import null_to_false, null_to_zero
from peakledger.functions.numbers import exact_mean, exact_sum, round_half_up
from peakledger.metering import ACCOUNT_COL, METER_EVENT_KEYS
from peakledger.operators.baseline import HIGH_5_OF_10, BaselineRules
from peakledger.operators.signups import get_first_signup_per_account

UNKNOWN_PARTNER = "Unknown"


def meter_incentives(
    performance: DataFrame,
    programs: DataFrame,
    rules: BaselineRules = HIGH_5_OF_10,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute baseline, actual and reduced kW and the incentive per meter and event.

    Columns listed in ``carry`` are passed through unchanged.
    """
    mean_rate = programs.agg(exact_mean("capacity_rate_per_kw")).scalar()
    reduction_kw = F.col("total_reduction_kwh") / rules.event_hours
    return performance.select(
        *METER_EVENT_KEYS,
        (F.col("total_cbl_kwh") / rules.event_hours).alias("cbl_kw"),
        (F.col("total_actual_kwh") / rules.event_hours).alias("actual_kw"),
        reduction_kw.alias("reduction_kw"),
        "responded_flag",
        null_to_false(reduction_kw < 0).alias("negative_reduction"),
        (F.when(reduction_kw < 0, 0.0).otherwise(reduction_kw) * mean_rate).alias(
            "incentive_usd"
        ),
        *carry,
    )


def aggregate_incentives_by_partner(
    performance: DataFrame,
    programs: DataFrame,
    signups: DataFrame,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Return each partner's meter event count, mean reduction, total incentives and negative reduction count.

    Each account is attributed to the partner on its first sign-up. Meters are aggregated per account before the
    partner join to avoid skew from accounts with many meters, such as landlords.
    """
    account_totals = (
        meter_incentives(performance, programs, rules, carry=("avg_kw_reduced",))
        .groupBy(ACCOUNT_COL)
        .agg(
            F.count("*").alias("meter_events"),
            F.count("avg_kw_reduced").alias("measured"),
            exact_sum("avg_kw_reduced").alias("kw_reduced"),
            exact_sum("incentive_usd").alias("incentive_usd"),
            F.count_if("negative_reduction").alias("negative_cases"),
        )
    )
    account_partners = get_first_signup_per_account(signups).select(
        ACCOUNT_COL, "partner_name"
    )
    return (
        account_totals.join(account_partners, ACCOUNT_COL, "left")
        .groupBy(F.coalesce("partner_name", F.lit(UNKNOWN_PARTNER)).alias("segment"))
        .agg(
            F.sum("meter_events").alias("events_participated"),
            round_half_up(
                F.try_divide(exact_sum("kw_reduced"), F.sum("measured")), 3
            ).alias("avg_kw_reduced"),
            round_half_up(null_to_zero(exact_sum("incentive_usd")), 2).alias(
                "total_incentive_usd"
            ),
            F.sum("negative_cases").alias("negative_cases"),
        )
    )


def compute_incentive_totals(partner_totals: DataFrame) -> DataFrame:
    """Sum the already rounded partner totals into one row, so that both tables reconcile to the cent."""
    return partner_totals.agg(
        round_half_up(null_to_zero(exact_sum("total_incentive_usd")), 2).alias(
            "total_settlement_usd"
        ),
        null_to_zero(F.sum("negative_cases")).alias("negative_cases"),
    )
