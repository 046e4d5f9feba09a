"""Cleaning of the utilities' event meter files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null, null_to_false, null_to_zero
from peakledger.functions.dates import local_to_utc, wall_clock
from peakledger.functions.numbers import finite_or_null
from peakledger.functions.text import empty_to_null
from peakledger.metering import ACCOUNT_COL, ACCOUNT_EVENT_KEYS, SLOTS_PER_FILE
from peakledger.operators.keyed import (
    first_per_key,
    repartition_and_split_hot_keys,
    with_group_totals,
)

# What makes two rows the same read. Add "meter_id" to keep equal reads of an account's different meters apart.
READ_KEY = (ACCOUNT_COL, "interval_start_local", "usage_kwh")
DEDUPE_ORDER = (
    "source_file",
    "meter_id",
    "event_id",
    "is_event_window",
    "data_quality_flag",
    "interval_start_utc",
)
ACCOUNT_FILE_KEY = (*ACCOUNT_EVENT_KEYS, "source_file")
METER_TIME_ZONE = "America/New_York"

CLEAN_COLUMNS = (
    ACCOUNT_COL,
    "meter_id",
    "interval_start_local",
    "local_ts",
    "interval_start_utc",
    "usage_kwh",
    "data_quality_flag",
    "event_id",
    "is_event_window",
    "source_file",
    "is_error",
    "intervals_expected",
    "intervals_actual",
)


def is_actual() -> Column:
    """Whether the utility measured the read."""
    return F.col("data_quality_flag") == "A"


def is_estimated() -> Column:
    """Whether the utility estimated the read."""
    return F.col("data_quality_flag") == "E"


def is_negative() -> Column:
    """Whether the read shows negative usage, which is a meter error."""
    return null_to_false(F.col("usage_kwh") < 0)


def normalize_reads(raw: DataFrame) -> DataFrame:
    """Raw reads with empty text and non-finite usage turned into null."""
    texts = {name: empty_to_null(name) for name, kind in raw.dtypes if kind == "string"}
    return raw.withColumns({**texts, "usage_kwh": finite_or_null("usage_kwh")})


def _dedupe_with_skew_split(
    raw: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame | None]:
    """The rows of :func:`dedupe_reads`: those of ordinary accounts, still gathered by account, and all others.

    An account's reads have most of their values in common. Kept together, they take a fraction of the space in
    this shuffle and in later ones, and later aggregates fold them before they are shuffled.
    """
    rows = normalize_reads(raw.drop("received_at"))
    order = [name for name in DEDUPE_ORDER if name in rows.columns and name not in keys]
    ordinary, crowded = (
        repartition_and_split_hot_keys(rows, ACCOUNT_COL)
        if ACCOUNT_COL in keys
        else (None, rows)
    )
    if crowded is not None:
        crowded = first_per_key(crowded, keys, order, F.count("*").alias("copies"))
    if ordinary is not None:
        rest = [name for name in rows.columns if name not in keys and name not in order]
        read = Window.partitionBy(*keys, "_lane").orderBy(
            *map(F.asc_nulls_last, order), *rest, "_lane"
        )
        whole_read = read.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = ordinary.withColumns(
            {
                "_rank": F.row_number().over(read),
                "copies": F.count("*").over(whole_read),
            }
        )
        ordinary = ranked.filter(F.col("_rank") == 1).drop("_rank")
        if "usage_kwh" in keys:
            # A key of -0.0 comes out of an aggregate as 0.0.
            ordinary = ordinary.withColumn("usage_kwh", F.col("usage_kwh") + 0.0)
    return ordinary, crowded


def _union_parts(*parts: DataFrame | None) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (part.drop("_lane") for part in parts if part is not None),
    )


def dedupe_reads(raw: DataFrame, keys: Sequence[str] = READ_KEY) -> DataFrame:
    """One row per read, from the first file that brought it, with the number of ``copies`` that arrived.

    This runs a job, which counts the rows per account.
    """
    return _union_parts(*_dedupe_with_skew_split(raw, keys))


def parse_and_flag_reads(reads: DataFrame) -> DataFrame:
    """Reads with their local time parsed into ``local_ts``, and with negative usage flagged as ``is_error``."""
    return reads.withColumns(
        {"local_ts": wall_clock("interval_start_local"), "is_error": is_negative()}
    )


def fill_utc(reads: DataFrame, zone: Column | str = METER_TIME_ZONE) -> DataFrame:
    """Interpreted reads with their UTC time parsed, or derived from local time where the file gave none.

    ``zone`` is the name of the meters' time zone, or a column that holds it.
    """
    given = F.col("interval_start_utc")
    utc = F.when(given.isNull(), local_to_utc("local_ts", F.lit(zone))).otherwise(
        wall_clock(given)
    )
    return reads.withColumn("interval_start_utc", utc)


def get_usable_reads(raw: DataFrame, keys: Sequence[str] = READ_KEY) -> DataFrame:
    """The rows of :func:`clean_reads` without UTC times and completeness counts, which no calculation needs.

    The UTC text is the last tie-breaker between copies, so leaving it out of the shuffle changes no other column.
    """
    return parse_and_flag_reads(
        dedupe_reads(raw.drop("interval_start_utc"), keys)
    ).drop("copies")


def completeness_aggs() -> list[Column]:
    """Aggregates over an account's rows in one file: the reads that its meters owe, and those that came."""
    return [
        (F.count_distinct("meter_id") * SLOTS_PER_FILE).alias("intervals_expected"),
        F.count("*").alias("intervals_actual"),
    ]


def with_completeness(reads: DataFrame) -> DataFrame:
    """Reads with the expected and actual number of reads of their account, event and file."""
    spread_by = ["meter_id", "local_ts", "usage_kwh"]
    return with_group_totals(
        reads, ACCOUNT_FILE_KEY, *completeness_aggs(), spread_by=spread_by
    )


def _with_colocated_completeness(reads: DataFrame) -> DataFrame:
    """:func:`with_completeness` without a shuffle, for reads that are gathered by account."""
    file = Window.partitionBy(*ACCOUNT_FILE_KEY, "_lane").orderBy(
        F.asc_nulls_last("meter_id")
    )
    whole_file = file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    meters = null_to_zero(
        F.max(F.when(F.isnotnull("meter_id"), F.col("_meter"))).over(whole_file)
    ).cast("bigint")
    counts = {
        "intervals_expected": meters * SLOTS_PER_FILE,
        "intervals_actual": F.count("*").over(whole_file),
    }
    return (
        reads.withColumn("_meter", F.dense_rank().over(file))
        .withColumns(
            {
                name: F.when(all_not_null(*ACCOUNT_FILE_KEY), count)
                for name, count in counts.items()
            }
        )
        .drop("_meter")
    )


def _repartition_by_event(
    ordinary: DataFrame | None, crowded: DataFrame | None
) -> DataFrame:
    """Both parts of the cleaned reads, with each event's in as few tasks as its size allows.

    An ordinary meter's reads of one file travel as one row, with a list per column. All lists but that of the usage
    are nearly alike for an event's meters, and compress away. The reads of a crowded account are never grouped.
    """
    # Groups leave a task in the order of these keys, so an event's meters lie side by side.
    shared = [
        "event_id",
        "source_file",
        ACCOUNT_COL,
        "meter_id",
        "intervals_expected",
        "intervals_actual",
    ]
    own = [name for name in CLEAN_COLUMNS if name not in shared]
    read = F.struct(*own)
    series = _union_parts(
        (
            None
            if ordinary is None
            else ordinary.groupBy(*shared, "_lane").agg(
                F.collect_list(read).alias("reads")
            )
        ),
        (
            None
            if crowded is None
            else crowded.select(*shared, F.array(read).alias("reads"))
        ),
    )
    lists = series.select(*shared, *(F.col("reads")[name].alias(name) for name in own))
    return lists.hint("rebalance", "event_id").select(
        *shared, F.inline(F.arrays_zip(*own))
    )


def clean_reads(
    raw: DataFrame,
    keys: Sequence[str] = READ_KEY,
    zone: Column | str = METER_TIME_ZONE,
    by_event: bool = False,
) -> DataFrame:
    """Reads as they are stored: without resubmissions, with parsed times, error flags and completeness counts.

    With ``by_event``, they come dealt to tasks by event, ready to be written into a folder for each.
    """
    ordinary, crowded = _dedupe_with_skew_split(raw, keys)
    if ordinary is not None:
        ordinary = fill_utc(
            parse_and_flag_reads(_with_colocated_completeness(ordinary.drop("copies"))),
            zone,
        )
    if crowded is not None:
        crowded = fill_utc(
            with_completeness(parse_and_flag_reads(crowded.drop("copies"))), zone
        )
    cleaned = (
        _repartition_by_event(ordinary, crowded)
        if by_event
        else _union_parts(ordinary, crowded)
    )
    return cleaned.select(*CLEAN_COLUMNS)


def validate_reads(raw: DataFrame) -> DataFrame:
    """Normalized reads with ``local_ts``, and a ``reason`` on those that cannot be placed in meter, event and time."""
    reason = (
        F.when(F.isnull(ACCOUNT_COL), "missing_account")
        .when(F.isnull("meter_id"), "missing_meter")
        .when(F.isnull("event_id"), "missing_event")
        .when(F.isnull("local_ts"), "unreadable_time")
    )
    return (
        normalize_reads(raw)
        .withColumn("local_ts", wall_clock("interval_start_local"))
        .withColumn("reason", reason)
    )
