"""Per-key aggregation and join helpers that tolerate data skew.

A landlord's account, a placeholder email or a blank value would send all its rows to one task in a window or in
a plain join against an aggregate. The operators use these helpers wherever such hot keys can occur.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null

# One bucket per bit of a bigint, so a set of salts fits in a bitmask.
NUM_SALT_BUCKETS = 64

# A key is hot if it has over 1/4 of an average task's rows. It is then split into buckets of about 1/16 of a task.
_HOT_KEYS_PER_TASK = 4
_SALT_BUCKETS_PER_TASK = 16
# Maximum number of keys to salt. Any other key has under 0.1% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 1024

# Row count threshold for broadcasting a table. Assumes narrow rows.
MAX_BROADCAST_ROWS = 1_000_000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls last), along with the per-key aggregates ``totals``.

    The remaining columns break ties, so the result does not depend on input order. This is implemented as an
    aggregation, so each task keeps only one row per key before the shuffle.
    """
    return _select_row_per_key(F.min, rows, keys, order, totals)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row. Nulls sort last, so they take precedence over any value."""
    return _select_row_per_key(F.max, rows, keys, order, totals)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Sequence[Column],
) -> DataFrame:
    columns = rows.columns
    sort_exprs = [expr for name in order for expr in (F.isnull(name), F.col(name))]
    tiebreak_cols = [name for name in columns if name not in keys and name not in order]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*sort_exprs, *tiebreak_cols)).alias("_row"), *totals
    )
    output_cols = [name if name in keys else f"_row.{name}" for name in columns]
    return aggregated.select(*output_cols, *aggregated.columns[len(keys) + 1 :])


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *extra_conditions: Column,
    spread_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an equi-join that is eligible for adaptive query execution's skew join optimization.

    Spark splits a skewed partition only if both sides come straight from a shuffle and no later step relies on
    the join's partitioning. A side that was just aggregated by the join key rules that out. Joining on an expression
    equivalent to the key restores both conditions. A side that turns out to be small is still broadcast.
    ``extra_conditions`` are additional join predicates.

    Rows with a null key never match, so they can go to any partition. If ``spread_nulls_by`` is given, they are
    distributed by those columns instead of all going to one. The keys must then have the same types on both sides.
    """

    def wrap_key(name: str) -> Column:
        return F.when(F.isnotnull(name), F.col(name))

    if how in ("inner", "left_semi"):
        rows = rows.filter(all_not_null(*keys))
        table = table.filter(all_not_null(*keys))
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [wrap_key(key) == wrap_key(right_keys[key]) for key in keys]
    if spread_nulls_by:
        partition_hash = F.when(all_not_null(*keys), F.xxhash64(*keys)).otherwise(
            F.xxhash64(*spread_nulls_by)
        )
        conditions.append(partition_hash == F.xxhash64(*right_keys.values()))
    return rows.join(
        table.withColumnsRenamed(right_keys), [*conditions, *extra_conditions], how
    ).drop(*right_keys.values())


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``columns``. ``lanes`` maps each hot key's hash to its number of salt buckets."""

    columns: Sequence[str]
    lanes: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> "HotKeys":
        """Detect hot keys by counting rows per key, including null. Triggers a job that reads only ``columns``."""
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        counts = rows.select(F.xxhash64(*columns).alias("key")).rollup("key").count()
        max_keys = min(_HOT_KEYS_PER_TASK * num_partitions, MAX_HOT_KEYS)
        top_counts = dict(counts.orderBy(F.desc("count")).take(max_keys + 1))
        rows_per_task = top_counts.pop(None, 0) / num_partitions
        hot = {
            key: count
            for key, count in top_counts.items()
            if count > max(rows_per_task / _HOT_KEYS_PER_TASK, 1)
        }
        return cls(
            columns,
            {
                key: min(math.ceil(n / rows_per_task * _SALT_BUCKETS_PER_TASK), n)
                for key, n in hot.items()
            },
        )

    def lane_count(self, rows: DataFrame) -> Column:
        """Return each key's salt bucket count. Keys are cast to the types in ``rows`` so both join sides hash alike."""
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(rows.schema[name].dataType) for name in self.columns)
        )
        bucket_counts = F.map_from_arrays(
            F.lit(list(self.lanes)).cast("array<bigint>"),
            F.lit(list(self.lanes.values())),
        )
        return F.coalesce(bucket_counts[key_hash], F.lit(1))

    def is_hot(self, rows: DataFrame) -> Column:
        """Return whether each row of ``rows`` has a hot key."""
        return self.lane_count(rows) > 1


def repartition_and_split_hot_keys(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-hot rows partitioned by ``key``, and the hot-key rows (``None`` if there are none).

    The first DataFrame has a ``_lane`` column. Windows partitioned by ``key``, ``_lane`` and any other columns need
    no further shuffle. Hot-key rows stay distributed by their input partition. Both outputs share one shuffle,
    which follows a job that counts the keys.
    """
    hot = HotKeys.of(rows, key)
    salt = F.when(hot.is_hot(rows), F.spark_partition_id()).otherwise(-1)
    repartitioned = rows.withColumn("_lane", salt).repartition(key, "_lane")
    if not hot.lanes:
        return repartitioned, None
    # spark_partition_id() blocks predicate pushdown. Below the shuffle, these filters would each need their own scan.
    is_not_hot = F.when(F.spark_partition_id() >= 0, F.col("_lane")) < 0
    return repartitioned.filter(is_not_hot), repartitioned.filter(~is_not_hot).drop(
        "_lane"
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *extra_conditions: Column,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that salts the hot keys of ``rows``, regardless of Spark's settings.

    Rows with a hot key are assigned to salt buckets by ``spread_by``, and the matching rows of ``table`` are
    replicated to each bucket. Other keys are joined as usual, so ``table`` can be any size and is shuffled once.

    By default, hot keys are detected by counting ``rows``. If ``rows`` is expensive to compute, pass ``hot`` computed
    on a subset of the join keys in an upstream table. It affects only load balancing, never the result.
    """
    hot = hot or HotKeys.of(rows, *keys)
    if how not in ("inner", "left", "left_semi", "left_anti") or not set(
        hot.columns
    ) <= set(keys):
        raise ValueError(
            f"Cannot salt a {how} join on {list(keys)} by {list(hot.columns)}"
        )
    if not hot.lanes:
        return skew_join(rows, table, keys, how, *extra_conditions)
    num_buckets = hot.lane_count(rows)
    salted = rows.withColumn("_lane", F.pmod(F.hash(*spread_by), num_buckets))
    replicated = table.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return skew_join(
        salted,
        replicated.filter(all_not_null(*keys)),
        [*keys, "_lane"],
        how,
        *extra_conditions,
    ).drop("_lane")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join a materialized lookup table, using a broadcast join if its row count allows and a salted join otherwise."""
    if table.count() <= MAX_BROADCAST_ROWS:
        return skew_join(rows, F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how, spread_by=spread_by)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *totals: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add each group's aggregates to its rows. Rows with a null key get nulls.

    Rows are salted by ``spread_by`` and the aggregates are replicated only to the salts that their group uses. A large
    group is therefore joined across many tasks, while a single-row group needs only one copy.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALT_BUCKETS)).cast("int")
    )
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_salt"))
    group_totals = salted.groupBy(*keys).agg(
        *totals, F.bit_or(salt_bit).alias("_salts")
    )
    replicated = (
        group_totals.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
        .filter(F.bit_get("_salts", "_salt") == 1)
        .drop("_salts")
    )
    return skew_join(salted, replicated, [*keys, "_salt"]).drop("_salt")
