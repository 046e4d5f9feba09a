"""Data quality reports for fixing customer records: duplicates, mistyped account numbers and status conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.accounts import (
    exact_account,
    normalize_account,
    strip_leading_zeros,
)
from peakledger.functions.columns import null_to_false
from peakledger.functions.text import matches, standard_status, trimmed
from peakledger.metering import ACCOUNT_COL
from peakledger.operators.components import find_component_roots
from peakledger.operators.keyed import salted_join, with_group_totals

# Account numbers long enough that a match at edit distance 1 is unlikely to be a coincidence.
PLAUSIBLE_ACCOUNT_PATTERN = r"\d{9,11}"


def group_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Assign each raw customer to a group connected by shared emails or accounts, directly or transitively.

    Each customer is linked only to the lowest customer ID for each of its keys, so a placeholder email adds one
    edge per customer rather than one per pair. Triggers Spark jobs, as :func:`find_component_roots` does.
    """
    match_keys = customers.select(
        "customer_id",
        F.when(trimmed("email") != "", F.col("email")).alias("email"),
        strip_leading_zeros(normalize_account("utility_account_number")).alias(
            "account"
        ),
    )
    unpivoted_keys = match_keys.unpivot(
        "customer_id", ["email", "account"], "kind", "key"
    ).filter(F.col("key") != "")
    edges = with_group_totals(
        unpivoted_keys,
        ["key", "kind"],
        F.min("customer_id").alias("holder"),
        spread_by=["customer_id"],
    )
    members = find_component_roots(edges.select("customer_id", "holder")).toDF(
        "customer_id", "group_id"
    )

    roots = members.select(
        F.col("group_id").alias("customer_id"), "group_id"
    ).distinct()
    customer_groups = with_group_totals(
        members.unionByName(roots),
        ["group_id"],
        F.count("*").alias("group_size"),
        spread_by=["customer_id"],
    )
    return customers.join(customer_groups, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _generate_edit_variants(
    account_col: str, replacement: str, num_chars: int
) -> Column:
    """Return an array of account variants, one per position, with ``num_chars`` characters replaced."""
    positions = F.sequence(F.lit(1), F.length(account_col) + 1 - num_chars)
    return F.transform(
        positions,
        lambda position: F.overlay(
            account_col, F.lit(replacement), position, num_chars
        ),
    )


def suggest_account_matches(
    linked_signups: DataFrame, customers: DataFrame
) -> DataFrame:
    """For each unmatched account, return all cleaned customers whose account is at Levenshtein distance 1.

    Both sides are exploded into patterns with at most one wildcard and equi-joined. A pattern matches at most
    ten distinct customer accounts, so the join scales linearly without capping the number of candidates.
    """
    unmatched = (
        linked_signups.filter(
            F.isnull("customer_id") & matches(ACCOUNT_COL, PLAUSIBLE_ACCOUNT_PATTERN)
        )
        .select(ACCOUNT_COL)
        .distinct()
    )
    customer_accounts = customers.select(
        "customer_id", exact_account("utility_account_number").alias("customer_account")
    )
    customer_accounts = customer_accounts.filter(
        matches("customer_account", PLAUSIBLE_ACCOUNT_PATTERN)
    )

    unmatched_patterns = F.concat(
        _generate_edit_variants(ACCOUNT_COL, "?", 1),
        _generate_edit_variants(ACCOUNT_COL, "?", 0),
        _generate_edit_variants(ACCOUNT_COL, "", 1),
    )
    customer_patterns = F.array_append(
        _generate_edit_variants("customer_account", "?", 1), F.col("customer_account")
    )
    # Hint a sort-merge join to prevent a broadcast: Spark's size estimate ignores the explode into patterns.
    near_matches = (
        unmatched.withColumn("pattern", F.explode(unmatched_patterns))
        .hint("merge")
        .join(
            customer_accounts.select("customer_account")
            .distinct()
            .withColumn("pattern", F.explode(customer_patterns)),
            "pattern",
        )
        .filter(F.col(ACCOUNT_COL) != F.col("customer_account"))
        .select(ACCOUNT_COL, "customer_account")
        .distinct()
    )
    candidates = salted_join(
        customer_accounts,
        near_matches,
        ["customer_account"],
        "inner",
        spread_by=["customer_id"],
    )
    candidates = candidates.select(ACCOUNT_COL, "customer_id", "customer_account")
    return with_group_totals(
        candidates,
        [ACCOUNT_COL],
        F.count("*").alias("candidates"),
        spread_by=["customer_id"],
    )


def count_status_conflicts(
    linked_signups: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Count sign-ups and customers by partner, portal status and latest CRM enrollment status, flagging conflicts.

    ``enrollments`` must have one row per customer. Sign-ups are aggregated before the join to avoid skew from
    customers with many sign-ups, such as landlords.
    """
    crm_statuses = enrollments.select(
        "customer_id", standard_status("status").alias("crm_status")
    )
    counts = (
        linked_signups.groupBy(
            "customer_id",
            "partner_name",
            F.col("enrollment_status").alias("portal_status"),
        )
        .count()
        .join(crm_statuses, "customer_id")
        .groupBy("partner_name", "portal_status", "crm_status")
        .agg(F.sum("count").alias("signups"), F.count("*").alias("customers"))
    )
    return counts.withColumn(
        "is_conflict", null_to_false(F.col("portal_status") != F.col("crm_status"))
    )
