"""Enrollment funnels from lead to twelve-month retention, built separately from CRM and portal data.

Stages are counted independently, so a later one can exceed an earlier one.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.columns import null_to_false, null_to_zero
from peakledger.functions.numbers import percent
from peakledger.functions.text import trimmed
from peakledger.metering import ACCOUNT_COL
from peakledger.operators.crm import is_active_enrollment, with_event_day
from peakledger.operators.signups import is_active_signup, snapshot_date

STAGES = (
    "lead_captured",
    "utility_data_authorized",
    "market_registered",
    "active_enrolled",
    "event_participated",
    "retained_12mo",
)


def _aggregate_stage_totals(df: DataFrame, counts: Sequence[Column | str]) -> DataFrame:
    """Sum each stage's entry in ``counts``, returning a single row with one column per stage."""
    return df.agg(
        *(
            null_to_zero(F.sum(count)).alias(stage)
            for stage, count in zip(STAGES, counts, strict=True)
        )
    )


def _unpivot_stages(totals: DataFrame, **columns: Sequence[Column]) -> DataFrame:
    """Unpivot ``totals`` to one row per stage, in order. Each entry in ``columns`` holds one expression per stage."""
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(index + 1).alias("stage_order"),
            *(values[index].alias(name) for name, values in columns.items()),
        )
        for index, stage in enumerate(STAGES)
    ]
    return totals.select(F.inline(F.array(*stage_structs)))


def crm_funnel(
    customers: DataFrame, enrollments: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Return the customer count and percentage of all leads for each stage.

    Expects raw ``customers`` and cleaned ``enrollments``. A customer counts once per enrollment, and at least once.
    A customer has participated if their program called any event on or after their enrollment date, so only the
    program's latest event needs checking.
    """
    last_events = (
        with_event_day(events)
        .groupBy("program_id")
        .agg(F.max("event_day").alias("last_event_day"))
    )
    is_active = is_active_enrollment()
    customer_stats = (
        enrollments.join(F.broadcast(last_events), "program_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("enrollments"),
            F.count_if(is_active).alias("active"),
            F.bool_or(
                is_active & (F.col("enrolled_date") <= F.col("last_event_day"))
            ).alias("participated"),
            F.count_if(
                is_active & (F.datediff(F.lit(as_of), "enrolled_date") >= 365)
            ).alias("retained"),
        )
    )
    weight = F.coalesce("enrollments", F.lit(1))
    authorized_count = F.when(F.trim("utility_account_number") != "", weight)
    totals = _aggregate_stage_totals(
        customers.join(customer_stats, "customer_id", "left"),
        [
            weight,
            authorized_count,
            "enrollments",
            "active",
            F.when(F.col("participated"), weight),
            "retained",
        ],
    )
    return _unpivot_stages(
        totals,
        customer_count=[F.col(stage) for stage in STAGES],
        pct_of_leads=[percent(stage, STAGES[0], 1) for stage in STAGES],
    )


def portal_funnel(
    signups: DataFrame, performance: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return sign-up counts and stage-to-stage conversion rates, flagging the stage with the largest drop-off.

    A sign-up has participated if any meter on its account ever responded.
    """
    retention_cutoff = F.add_months(snapshot_date(signups, as_of), -12)
    account_stats = signups.groupBy(ACCOUNT_COL).agg(
        F.count("*").alias("signups"),
        F.count("enrollment_status").alias("registered"),
        F.count_if(is_active_signup()).alias("active"),
        F.count_if(
            is_active_signup() & (F.col("enrollment_date") <= retention_cutoff)
        ).alias("retained"),
    )
    responses = performance.groupBy(ACCOUNT_COL).agg(
        F.bool_or("responded_flag").alias("responded")
    )
    authorized_count = F.when(trimmed(ACCOUNT_COL) != "", F.col("signups"))
    totals = _aggregate_stage_totals(
        account_stats.join(responses, ACCOUNT_COL, "left"),
        [
            "signups",
            authorized_count,
            "registered",
            "active",
            F.when(F.col("responded"), F.col("signups")),
            "retained",
        ],
    )

    conversion_rates = F.array(
        F.lit(None),
        *(percent(stage, prev_stage, 1) for prev_stage, stage in pairwise(STAGES)),
    )
    min_rate_position = F.array_position("rates", F.array_min("rates"))
    return _unpivot_stages(
        totals.withColumn("rates", conversion_rates),
        customers=[F.col(stage) for stage in STAGES],
        conversion_pct=[F.get("rates", index) for index in range(len(STAGES))],
        is_largest_dropoff=[
            null_to_false(min_rate_position == index + 1)
            for index in range(len(STAGES))
        ],
    )


def funnel_dropoff(funnel: DataFrame) -> DataFrame:
    """Summarize the portal funnel in one row: the data authorization rate and the stage with the largest drop-off."""
    is_largest_dropoff = F.col("is_largest_dropoff")
    return funnel.agg(
        F.max(F.when(F.col("stage") == STAGES[1], F.col("conversion_pct"))).alias(
            "authorization_pct"
        ),
        F.max(F.when(is_largest_dropoff, F.col("stage"))).alias(
            "largest_dropoff_stage"
        ),
        F.max(F.when(is_largest_dropoff, F.col("conversion_pct"))).alias(
            "dropoff_conversion_pct"
        ),
    )
