"""Normalization of utility account numbers. Spreadsheets drop their leading zeros and append ".0"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peakledger.functions.columns import ColumnOrName, column
from peakledger.functions.text import empty_to_null, matches, trimmed

ACCOUNT_DIGITS = 10


def normalize_account(account: ColumnOrName) -> Column:
    """Trim whitespace from the account number and remove every ".0"."""
    return F.replace(trimmed(account), F.lit(".0"), F.lit(""))


def exact_account(account: ColumnOrName) -> Column:
    """Return the normalized account number, or null if it is empty."""
    return empty_to_null(normalize_account(account))


def zero_pad_account(account: ColumnOrName, width: int = ACCOUNT_DIGITS) -> Column:
    """Left-pad an all-digit account number with zeros to ``width``. Longer or non-digit values are left unchanged."""
    needs_padding = (F.length(account) < width) & matches(account, r"\d+")
    return F.when(needs_padding, F.lpad(account, width, "0")).otherwise(column(account))


def strip_leading_zeros(account: ColumnOrName) -> Column:
    """Strip leading zeros. Equivalent account numbers give the same result, so it can be used as a join key."""
    return F.ltrim(account, F.lit("0"))
