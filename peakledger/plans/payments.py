"""Jobs that calculate and reconcile customer and partner payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.metering import ACCOUNT_EVENT_KEYS
from peakledger.operators import incentives, settlement
from peakledger.operators.baseline import HIGH_5_OF_10, BaselineRules
from peakledger.plans.tables import Inputs, open_tables


def settlement_reconciliation(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compute earnings per customer and event from pre-event versus in-event load, at the program rate."""
    return open_tables(spark, inputs, store_dir).statement


def match_usage_to_customers(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Match each account's event usage to every customer it would be settled to, exposing shared accounts."""
    tables = open_tables(spark, inputs, store_dir)
    return settlement.match_usage_to_customers(
        tables.usage, tables.raw.read("crm_customers")
    )


def double_settled_accounts(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Find load reductions paid more than once because of shared accounts or duplicate enrollments."""
    return settlement.find_double_settled_accounts(
        open_tables(spark, inputs, store_dir).statement
    )


def partner_revenue_share(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compute each partner's monthly share of settled revenue from the enrollments it originated."""
    tables = open_tables(spark, inputs, store_dir)
    shares = settlement.partner_revenue_share(
        tables.statement, tables.enrollments, tables.partners
    )
    return shares.orderBy("partner_id", "event_month")


def meter_data_tie_out(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Reconcile raw meter row counts and energy with the settlement per event, accounting for every read."""
    tables = open_tables(spark, inputs, store_dir)
    raw_reads = tables.raw.read("meter_reads")
    customers = tables.raw.read("crm_customers")
    reconciled = settlement.reconcile_read_counts(
        raw_reads,
        tables.reads,
        customers,
        tables.enrollments,
        tables.programs,
        tables.events,
    )
    return reconciled.orderBy("event_id")


def meter_incentives(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Compute the incentive per meter and event against the customer baseline, floored at zero."""
    tables = open_tables(spark, inputs, store_dir, rules)
    return incentives.meter_incentives(tables.performance, tables.programs, rules)


def settlement_by_partner(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Aggregate incentives, mean reduction and negative reductions per partner."""
    tables = open_tables(spark, inputs, store_dir, rules)
    totals = incentives.aggregate_incentives_by_partner(
        tables.performance, tables.programs, tables.signups, rules
    )
    return totals.orderBy(F.desc("total_incentive_usd"), "segment")


def settlement_totals(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Compute total incentives and the number of negative reductions across all events."""
    return incentives.compute_incentive_totals(
        settlement_by_partner(spark, inputs, store_dir, rules)
    )


def settlement_incentive_bridge(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    rules: BaselineRules = HIGH_5_OF_10,
) -> DataFrame:
    """Break down each event's difference between settlement and dashboard incentives into five adjustments.

    - ``coverage_usd``: accounts present on only one side. The other four apply to accounts present on both.
    - ``repeats_usd``: paying an account once instead of once per enrollment.
    - ``baseline_usd``: measuring against the customer baseline instead of pre-event load.
    - ``floor_usd``: flooring reductions at zero, so meters whose load increased are not charged.
    - ``rate_usd``: paying the mean rate of all programs instead of the rate of the event's program.

    Null amounts and rates are treated as zero, so ``settlement_usd`` plus the adjustments always equals
    ``incentive_usd``. Both sides are unioned and aggregated per account to avoid joining two tables that grow with
    the number of meters.
    """
    tables = open_tables(spark, inputs, store_dir, rules)
    statement = tables.statement.select(
        *ACCOUNT_EVENT_KEYS, F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd")
    )
    meter_amounts = incentives.meter_incentives(
        tables.performance, tables.programs, rules
    ).select(
        *ACCOUNT_EVENT_KEYS,
        *(
            F.coalesce(name, F.lit(0.0)).alias(name)
            for name in ("incentive_usd", "reduction_kw")
        )
    )
    rates = tables.events.join(tables.programs, "program_id").select(
        "event_id", "capacity_rate_per_kw"
    )

    # An account's aggregates are null if and only if it has no rows on that side.
    account_totals = (
        statement.unionByName(meter_amounts, allowMissingColumns=True)
        .groupBy(*ACCOUNT_EVENT_KEYS)
        .agg(
            F.sum("revenue_usd").alias("settled"),
            F.max("revenue_usd").alias("settled_once"),
            F.sum("incentive_usd").alias("incentive"),
            F.sum("reduction_kw").alias("net_kw"),
            F.sum(F.greatest("reduction_kw", F.lit(0.0))).alias("shed_kw"),
        )
    )

    in_both = F.isnotnull("settled") & F.isnotnull("incentive")
    amounts = {
        "settlement_usd": F.col("settled"),
        "incentive_usd": F.col("incentive"),
        "coverage_usd": F.when(~in_both, F.coalesce("incentive", -F.col("settled"))),
    }
    for name in ("settled", "settled_once", "incentive", "net_kw", "shed_kw"):
        amounts[name] = F.when(in_both, F.col(name))
    event_totals = account_totals.groupBy("event_id").agg(
        *(
            F.coalesce(F.sum(amount), F.lit(0.0)).alias(name)
            for name, amount in amounts.items()
        )
    )

    rate = F.coalesce("capacity_rate_per_kw", F.lit(0.0))
    baseline_amount = rate * F.col("net_kw")
    floored_amount = rate * F.col("shed_kw")
    bridge = event_totals.join(rates, "event_id", "left").select(
        "event_id",
        "settlement_usd",
        "coverage_usd",
        (F.col("settled_once") - F.col("settled")).alias("repeats_usd"),
        (baseline_amount - F.col("settled_once")).alias("baseline_usd"),
        (floored_amount - baseline_amount).alias("floor_usd"),
        (F.col("incentive") - floored_amount).alias("rate_usd"),
        "incentive_usd",
    )
    return bridge.orderBy("event_id")
