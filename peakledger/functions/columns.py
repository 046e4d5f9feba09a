"""Small helpers for building column expressions."""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*values: ColumnOrName) -> Column:
    """Return true when none of the values is null."""
    return reduce(operator.and_, (F.isnotnull(value) for value in values))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def looked_up(key: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up the key in a small, non-empty literal map, returning null if it is absent."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))[
        column(key)
    ]


def null_to_false(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def null_to_zero(number: ColumnOrName) -> Column:
    """Coalesce a null number to zero."""
    return F.coalesce(number, F.lit(0))
