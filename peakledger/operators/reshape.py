"""Helpers for combining several small results into one table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_single_row_tables(*tables: DataFrame) -> DataFrame:
    """Combine tables of at most one row each into a single row with all their columns. An empty table yields nulls."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def count_rows_per_table(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, with its name in ``name_col`` and its ``row_count``."""
    counts = [
        table.agg(F.lit(name).alias(name_col), F.count("*").alias("row_count"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
