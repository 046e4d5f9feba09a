"""Customer settlement: load reduction against the simple baseline, priced at the rate of the event's program.

CRM customer records are used as is, and account numbers are matched ignoring leading zeros.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.accounts import strip_leading_zeros
from peakledger.functions.columns import null_to_false, null_to_zero
from peakledger.functions.dates import parse_iso_date
from peakledger.functions.numbers import denoised, exact_sum, round_half_up
from peakledger.metering import ACCOUNT_COL, ACCOUNT_EVENT_KEYS
from peakledger.operators.crm import get_billing_keys
from peakledger.operators.keyed import (
    HotKeys,
    salted_join,
    skew_join,
    with_group_totals,
)
from peakledger.operators.usage import aggregate_load_by_period

STATEMENT_KEY = ("event_id", ACCOUNT_COL, "enrollment_id")
_PAYEE_KEY = ("account_key", "program_id")


def match_usage_to_customers(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each account's event usage to every customer with that account number, and add the number of matches.

    Placeholder accounts are hot keys, so their customers are salted across partitions and their usage is replicated.
    """
    customer_accounts = get_billing_keys(customers, "utility_account_number").filter(
        F.isnotnull("account_key")
    )
    match_count = F.count("*").alias("matching_customers")
    with_counts = with_group_totals(
        customer_accounts, ["account_key"], match_count, spread_by=["customer_id"]
    )
    keyed_usage = usage.withColumn("account_key", strip_leading_zeros(ACCOUNT_COL))
    hot_keys = HotKeys.of(customer_accounts, "account_key")
    return salted_join(
        with_counts,
        keyed_usage,
        ["account_key"],
        "inner",
        spread_by=["customer_id"],
        hot=hot_keys,
    ).select(
        *ACCOUNT_EVENT_KEYS,
        "customer_id",
        "kw_reduced",
        (F.col(ACCOUNT_COL) == F.col("utility_account_number")).alias("exact_match"),
        "matching_customers",
    )


def _get_payees(customers: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return every enrollment of a known customer with an account, regardless of status or date."""
    enrollment_keys = enrollments.select("enrollment_id", "customer_id", "program_id")
    customer_accounts = get_billing_keys(customers, "full_name", "utility_name").filter(
        F.isnotnull("account_key")
    )
    return salted_join(
        enrollment_keys,
        customer_accounts,
        ["customer_id"],
        "inner",
        spread_by=["enrollment_id"],
    )


def _get_event_rates(events: DataFrame, programs: DataFrame) -> DataFrame:
    """Return every event of a known program, with that program's name and rate.

    Neither table grows with the number of meters, so the result is safe to broadcast.
    """
    rates = programs.select("program_id", "program_name", "capacity_rate_per_kw")
    return F.broadcast(
        events.select("event_id", "event_date", "program_id").join(rates, "program_id")
    )


def _has_baseline_and_event_reads() -> Column:
    return (F.col("baseline_rows") > 0) & (F.col("event_rows") > 0)


def settle(
    reads: DataFrame,
    customers: DataFrame,
    enrollments: DataFrame,
    programs: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Build the settlement statement: one row per event, metered account and enrollment in the event's program.

    Revenue is negative where load increased. Reads are aggregated per account and event before any join. The joins
    are salted to handle skew from accounts with many customers and customers with many enrollments.
    """
    loads = (
        aggregate_load_by_period(reads)
        .filter(_has_baseline_and_event_reads())
        .withColumn("account_key", strip_leading_zeros(ACCOUNT_COL))
    )
    with_rates = loads.join(_get_event_rates(events, programs), "event_id")
    line_items = salted_join(
        _get_payees(customers, enrollments),
        with_rates,
        _PAYEE_KEY,
        "inner",
        spread_by=["enrollment_id"],
    )
    reduction_kw = F.col("baseline_kw") - F.col("event_kw")
    return line_items.select(
        "event_id",
        "event_date",
        "customer_id",
        "enrollment_id",
        "full_name",
        ACCOUNT_COL,
        "utility_name",
        "program_name",
        *(
            round_half_up(name, 3).alias(name)
            for name in ("baseline_kwh", "event_kwh", "baseline_kw", "event_kw")
        ),
        round_half_up(reduction_kw, 3).alias("reduction_kw"),
        round_half_up(reduction_kw * F.col("capacity_rate_per_kw"), 2).alias(
            "revenue_usd"
        ),
        null_to_false(denoised(reduction_kw) < 0)
        .cast("int")
        .alias("negative_reduction_flag"),
    )


def find_double_settled_accounts(statement: DataFrame) -> DataFrame:
    """Find accounts settled more than once for the same event, with the total paid and the overpayment."""
    line_count = F.count("*")
    revenue = F.max("revenue_usd")
    per_account_event = statement.groupBy("event_id", ACCOUNT_COL).agg(
        line_count.alias("settlement_rows"),
        F.count_distinct("customer_id").alias("customers"),
        round_half_up(revenue * line_count, 2).alias("paid_usd"),
        round_half_up(revenue * (line_count - 1), 2).alias("excess_usd"),
    )
    return per_account_event.filter(F.col("settlement_rows") > 1)


def partner_revenue_share(
    statement: DataFrame, enrollments: DataFrame, partners: DataFrame
) -> DataFrame:
    """Compute the monthly settled revenue from each partner's enrollments, and the partner's share of it."""
    monthly_revenue = (
        statement.join(
            enrollments.select("enrollment_id", "partner_id"), "enrollment_id"
        )
        .groupBy(
            "partner_id",
            F.trunc(parse_iso_date("event_date"), "month").alias("event_month"),
        )
        .agg(
            F.count("*").alias("settlement_rows"),
            F.count_distinct("customer_id").alias("customers"),
            round_half_up(null_to_zero(exact_sum("revenue_usd")), 2).alias(
                "revenue_usd"
            ),
        )
    )
    return monthly_revenue.join(partners, "partner_id", "left").select(
        "partner_id",
        "event_month",
        "partner_name",
        "settlement_rows",
        "customers",
        "revenue_usd",
        round_half_up(F.col("revenue_usd") * F.col("revenue_share_pct"), 2).alias(
            "partner_share_usd"
        ),
    )


def diff_statements(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the line items added, removed or repriced between two statements, with the payment adjustment for each."""
    join_keys = [*STATEMENT_KEY, "customer_id"]
    before = previous.select(
        *join_keys,
        F.col("revenue_usd").alias("previous_revenue_usd"),
        F.lit(True).alias("was_listed"),
    )
    after = current.select(*join_keys, "revenue_usd", F.lit(True).alias("is_listed"))
    change_type = (
        F.when(F.isnull("was_listed"), "added")
        .when(F.isnull("is_listed"), "removed")
        .when(~F.equal_null("previous_revenue_usd", "revenue_usd"), "changed")
    )
    diff = before.join(after, join_keys, "full").select(
        *join_keys,
        change_type.alias("change_type"),
        "previous_revenue_usd",
        "revenue_usd",
        round_half_up(
            null_to_zero("revenue_usd") - null_to_zero("previous_revenue_usd"), 2
        ).alias("adjustment_usd"),
    )
    return diff.filter(F.isnotnull("change_type"))


def reconcile_read_counts(
    raw_reads: DataFrame,
    reads: DataFrame,
    customers: DataFrame,
    enrollments: DataFrame,
    programs: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Break down each event's raw read count into removed duplicates, errors, settled rows and unsettled rows."""
    event_flag = F.col("is_event_window")
    kwh = F.col("usage_kwh")
    is_valid = ~F.col("is_error")
    is_baseline_or_event = null_to_false(event_flag.isin(0, 1))
    account_totals = reads.groupBy(*ACCOUNT_EVENT_KEYS).agg(
        F.count("*").alias("clean_rows"),
        F.count_if("is_error").alias("error_rows"),
        F.count_if(is_valid & (event_flag == 0)).alias("baseline_rows"),
        F.count_if(is_valid & (event_flag == 1)).alias("event_rows"),
        null_to_zero(exact_sum(F.when(is_valid & is_baseline_or_event, kwh))).alias(
            "side_kwh"
        ),
        null_to_zero(exact_sum(F.when(is_valid & ~is_baseline_or_event, kwh))).alias(
            "other_kwh"
        ),
    )
    enrollees = (
        enrollments.select("customer_id", "program_id")
        .distinct()
        .join(get_billing_keys(customers), "customer_id")
    )
    payee_keys = enrollees.select(
        *_PAYEE_KEY, F.lit(True).alias("has_payee")
    ).distinct()
    keyed_totals = account_totals.withColumn(
        "account_key", strip_leading_zeros(ACCOUNT_COL)
    )
    with_rates = keyed_totals.join(
        _get_event_rates(events, programs), "event_id", "left"
    )
    raw_counts = raw_reads.groupBy("event_id").agg(F.count("*").alias("raw_rows"))

    is_settled = null_to_false("has_payee") & _has_baseline_and_event_reads()
    raw_rows, clean_rows, error_rows = (
        null_to_zero(F.sum(name)) for name in ("raw_rows", "clean_rows", "error_rows")
    )
    settled_rows = null_to_zero(
        F.sum(F.when(is_settled, F.col("baseline_rows") + F.col("event_rows")))
    )
    unsettled_kwh = F.col("other_kwh") + F.when(is_settled, 0.0).otherwise(
        F.col("side_kwh")
    )
    return (
        skew_join(with_rates, payee_keys, _PAYEE_KEY)
        .unionByName(raw_counts, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            raw_rows.alias("raw_rows"),
            clean_rows.alias("clean_rows"),
            (raw_rows - clean_rows).alias("removed_rows"),
            error_rows.alias("error_rows"),
            settled_rows.alias("settled_rows"),
            (clean_rows - error_rows - settled_rows).alias("unsettled_rows"),
            null_to_zero(exact_sum(F.when(is_settled, F.col("side_kwh")))).alias(
                "settled_kwh"
            ),
            null_to_zero(exact_sum(unsettled_kwh)).alias("unsettled_kwh"),
        )
    )
