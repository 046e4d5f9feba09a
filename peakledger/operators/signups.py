"""Cleaning of the partners' sign-up export, and lookups derived from it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.accounts import ACCOUNT_DIGITS
from peakledger.functions.dates import portal_date
from peakledger.functions.text import (
    normalize_serial,
    missing_to_null,
    standard_status,
    trimmed,
    yes_no,
)
from peakledger.metering import ACCOUNT_COL
from peakledger.operators.keyed import first_per_key

ACTIVE = "active"
INACTIVE = "inactive"
OPTED_OUT = "opted_out"


def standardize_signups(raw_df: DataFrame) -> DataFrame:
    """Normalize missing values, dates, statuses, serials and flags in the sign-up export.

    Any opt-out date, even an unparseable one, overrides the status. Short account numbers are only flagged here;
    missing leading zeros are restored during linking, where they can be validated against the CRM.
    """
    df = raw_df.withColumns(
        {
            name: missing_to_null(name)
            for name, dtype in raw_df.dtypes
            if dtype == "string"
        }
    )
    account = F.regexp_replace(F.coalesce(ACCOUNT_COL, F.lit("")), r"\.0\z", "")
    has_opted_out = trimmed("opt_out_date") != ""
    return df.withColumns(
        {
            "device_serial": normalize_serial("device_serial"),
            ACCOUNT_COL: account,
            "enrollment_date": portal_date("enrollment_date"),
            "enrollment_status": F.when(has_opted_out, OPTED_OUT).otherwise(
                standard_status("enrollment_status")
            ),
            "signup_incentive_paid": yes_no("signup_incentive_paid"),
            "missing_leading_zero_flag": F.length(account) < ACCOUNT_DIGITS,
        }
    )


def clean_signups(raw_df: DataFrame) -> DataFrame:
    """Standardize sign-ups and drop exact duplicates. A re-enrollment with a new serial remains a separate row."""
    return standardize_signups(raw_df).distinct()


def is_active_signup() -> Column:
    """Return whether a cleaned sign-up is active."""
    return F.col("enrollment_status") == ACTIVE


def snapshot_date(signups: DataFrame, as_of: date | None = None) -> Column:
    """Return the reporting date: ``as_of`` if given, else the latest enrollment date. Never uses the system clock."""
    return (
        signups.agg(F.max("enrollment_date")).scalar()
        if as_of is None
        else F.lit(as_of)
    )


def get_first_signup_per_account(signups: DataFrame) -> DataFrame:
    """Return each account's sign-up count and earliest sign-up, which determines its partner, zone and market."""
    order_by = [
        "enrollment_date",
        "device_serial",
        "partner_name",
        "utility_zone",
        "iso_market",
    ]
    return first_per_key(
        signups.select(ACCOUNT_COL, *order_by),
        [ACCOUNT_COL],
        order_by,
        F.count("*").alias("signups"),
    )


def get_first_signup_per_serial(signups: DataFrame) -> DataFrame:
    """Return the date and partner of each thermostat's earliest sign-up."""
    order_by = ["enrollment_date", "partner_name"]
    with_serial = signups.filter(F.isnotnull("device_serial")).select(
        "device_serial", *order_by
    )
    return first_per_key(with_serial, ["device_serial"], order_by)
