"""Cleaning of the CRM's customers and enrollments, and views of its event calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.accounts import (
    normalize_account,
    zero_pad_account,
    strip_leading_zeros,
)
from peakledger.functions.columns import null_to_false
from peakledger.functions.dates import parse_iso_date, utc_date
from peakledger.functions.numbers import decimal_number
from peakledger.functions.text import trimmed
from peakledger.operators.keyed import last_per_key, lookup_join
from peakledger.operators.signups import ACTIVE
from peakledger.sources.scratch import materialize

# The shortest account number that any utility has issued.
MIN_ACCOUNT_LENGTH = 7


def find_shared_emails(customers: DataFrame) -> DataFrame:
    """The emails that several customers have, compared exactly, with their number of ``customers``."""
    per_email = (
        customers.filter(F.isnotnull("email"))
        .groupBy("email")
        .agg(F.count("*").alias("customers"))
    )
    return per_email.filter(F.col("customers") > 1)


def repair_accounts(customers: DataFrame, width: int = MIN_ACCOUNT_LENGTH) -> DataFrame:
    """Customers with their account number tidied and, if it is too short to be real, padded with zeros."""
    return customers.withColumn(
        "utility_account_number",
        zero_pad_account(normalize_account("utility_account_number"), width),
    )


def clean_customers(raw: DataFrame, width: int = MIN_ACCOUNT_LENGTH) -> DataFrame:
    """Every customer, with a repaired account and a flag on those who share their email.

    This runs a job: the shared emails are written to the working space, and looked up where the customers are read.
    """
    shared = find_shared_emails(raw).select(
        "email", F.lit(True).alias("duplicate_customer_flag")
    )
    shared = materialize(shared, "shared-emails")
    flagged = lookup_join(
        repair_accounts(raw, width), shared, ["email"], spread_by=["customer_id"]
    )
    return flagged.withColumn(
        "duplicate_customer_flag", null_to_false("duplicate_customer_flag")
    )


def clean_enrollments(raw: DataFrame) -> DataFrame:
    """Every enrollment, with its pledge as a number of kW and its enrollment time as a UTC date."""
    without_unit = trimmed(F.regexp_replace("capacity_kw", "(?i)kw", ""))
    return raw.withColumns(
        {
            "enrolled_date": utc_date("enrolled_date"),
            "capacity_kw": decimal_number(without_unit),
        }
    )


def is_active_enrollment() -> Column:
    """Whether an enrollment is active. The CRM's status counts only in its exact spelling."""
    return F.col("status") == ACTIVE


def get_latest_enrollments(enrollments: DataFrame, programs: DataFrame) -> DataFrame:
    """Each customer's current enrollment with its program's name, type and rate. An undated one counts as latest."""
    details = enrollments.select(
        "customer_id",
        "enrollment_id",
        "program_id",
        "partner_id",
        "enrolled_date",
        "status",
        "capacity_kw",
    )
    terms = ["program_name", "program_type", "capacity_rate_per_kw"]
    latest = last_per_key(details, ["customer_id"], ["enrolled_date", "enrollment_id"])
    tariffs = F.broadcast(programs.select("program_id", *terms))
    return latest.join(tariffs, "program_id", "left").select(*details.columns, *terms)


def get_billing_keys(customers: DataFrame, *details: str) -> DataFrame:
    """Each customer's ``account_key``, under which settlement finds its meters: the account without leading zeros."""
    return customers.select(
        "customer_id",
        strip_leading_zeros("utility_account_number").alias("account_key"),
        *details
    )


def with_event_day(events: DataFrame) -> DataFrame:
    """Events with their date text parsed into ``event_day``, which is null if the text is unreadable."""
    return events.withColumn("event_day", parse_iso_date("event_date"))


def exclude_event_days(rows: DataFrame, events: DataFrame) -> DataFrame:
    """The rows on whose ``day`` no event was called anywhere.

    The broadcast side has one row per calendar date, however many events there are.
    """
    event_days = events.select(parse_iso_date("event_date").alias("day")).distinct()
    return rows.join(F.broadcast(event_days), "day", "left_anti")
