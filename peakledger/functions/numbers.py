"""Parsing, summing and rounding of measured values.

Readings and monetary amounts are decimal numbers stored as doubles. These helpers match decimal arithmetic
regardless of row order or partitioning, without the cost and overflow errors of high-precision decimal types.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peakledger.functions.columns import ColumnOrName, column
from peakledger.functions.text import matches

DECIMAL_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# Floating-point error tolerated below a rounding midpoint: absolute (in units of the last retained digit) and relative.
_ABSOLUTE_TOLERANCE = 1e-7
_RELATIVE_TOLERANCE = 1e-15


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), column(number))


def is_valid_usage(kwh: ColumnOrName) -> Column:
    """Return true for finite, non-negative usage. Written as a range check to allow predicate pushdown."""
    return (column(kwh) >= 0) & (column(kwh) < float("inf"))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, returning null if it is invalid. A plain cast would also accept "1d" and "NaN"."""
    return F.when(
        matches(text, DECIMAL_NUMBER), finite_or_null(column(text).try_cast("double"))
    )


def round_half_up(number: ColumnOrName, places: int) -> Column:
    """Round half away from zero, including values just short of the midpoint due to floating-point error."""
    scale = 10.0**places
    adjusted = (
        column(number) * (scale * (1 + _RELATIVE_TOLERANCE))
        + F.signum(number) * _ABSOLUTE_TOLERANCE
    )
    return F.rint(adjusted) / scale + 0.0


def denoised(number: ColumnOrName) -> Column:
    """Round to 12 decimal places, so that floating-point error does not affect threshold comparisons."""
    return F.rint(column(number) * 1e12) / 1e12


def exact_sum(number: ColumnOrName) -> Column:
    """Compute an aggregate sum to 12 decimal places that is independent of row order.

    Each value is split into integer thousandths and an integer remainder, both of which sum without rounding error.
    """
    scaled = column(number) * 1e3
    thousandths = F.rint(scaled)
    remainder = F.rint((scaled - thousandths) * 1e9)
    return (F.sum(thousandths) + F.sum(remainder) / 1e9) / 1e3


def exact_mean(number: ColumnOrName) -> Column:
    """Compute the aggregate mean of the non-null values using :func:`exact_sum`."""
    return F.try_divide(exact_sum(number), F.count(number))


def percent(
    part: ColumnOrName, total: ColumnOrName, places: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded if ``places`` is given, or null when ``total`` is zero."""
    percentage = F.try_divide(column(part) * 100.0, total)
    return percentage if places is None else round_half_up(percentage, places)
