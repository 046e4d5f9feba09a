"""Text normalization shared by all sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peakledger.functions.columns import ColumnOrName, column, looked_up

# All Unicode whitespace characters; the highest is U+3000. Spark's built-in trim removes only spaces.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# Missing-value placeholders used in partner exports.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Accepted string representations of true and false.
TRUE_WORDS = ("true", "1", "yes")
FALSE_WORDS = ("false", "0", "no")

# Maps enrollment status synonyms to the canonical status used in reports.
STATUS_SYNONYMS = {"enrolled": "active", "pending": "inactive", "suspended": "inactive"}


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return true when the entire string matches the regular expression."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(column(text) != "", column(text))


def missing_to_null(text: ColumnOrName) -> Column:
    """Replace the placeholders in ``MISSING_TOKENS`` with null."""
    # Across a dozen columns, isin would generate code that exceeds the JVM's size limit for compilation.
    return F.when(
        ~F.array_contains(F.lit(list(MISSING_TOKENS)), column(text)), column(text)
    )


def yes_no(text: ColumnOrName) -> Column:
    """Parse a boolean string, returning null if it is unrecognized. A cast would also accept "y" and "t"."""
    return looked_up(
        F.lower(trimmed(text)),
        dict.fromkeys(TRUE_WORDS, True) | dict.fromkeys(FALSE_WORDS, False),
    )


def standard_status(text: ColumnOrName) -> Column:
    """Trim and lowercase an enrollment status, then resolve synonyms. Unknown statuses pass through."""
    status = F.lower(trimmed(text))
    return F.coalesce(looked_up(status, STATUS_SYNONYMS), status)


def normalize_serial(serial: ColumnOrName) -> Column:
    """Replace underscores with dashes in a thermostat serial, as the portal and device service format it differently."""
    return F.replace(serial, F.lit("_"), F.lit("-"))
