"""Data quality metrics for missing and estimated meter reads, by file, event, zone and meter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null, null_to_false, null_to_zero
from peakledger.functions.dates import minute_interval, wall_clock
from peakledger.functions.numbers import exact_sum, percent
from peakledger.metering import (
    ACCOUNT_COL,
    ACCOUNT_EVENT_KEYS,
    METER_KEYS,
    METER_EVENT_KEYS,
    SLOT_MINUTES,
    SLOTS_BEFORE_EVENT,
    SLOTS_PER_FILE,
)
from peakledger.operators.keyed import skew_join, with_group_totals
from peakledger.operators.reads import (
    ACCOUNT_FILE_KEY,
    READ_KEY,
    completeness_aggs,
    dedupe_reads,
    is_actual,
    is_estimated,
    normalize_reads,
)
from peakledger.operators.signups import get_first_signup_per_account

# Percentage of missing reads above which the utility is asked to resend the data.
FOLLOW_UP_THRESHOLD_PCT = 5


def _read_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.count("usage_kwh").alias("with_usage"),
        F.count_if(is_actual()).alias("actual"),
        F.count_if(is_estimated()).alias("estimated"),
    ]


def compute_read_completeness(reads: DataFrame) -> DataFrame:
    """Count expected, received and missing reads per account, event and file."""
    counts = (
        reads.filter(all_not_null(*ACCOUNT_EVENT_KEYS))
        .groupBy(*ACCOUNT_FILE_KEY)
        .agg(*completeness_aggs())
    )
    return counts.withColumn(
        "intervals_missing", F.col("intervals_expected") - F.col("intervals_actual")
    )


def summarize_quality_by_file(
    reads: DataFrame, once_per_account: bool = False
) -> DataFrame:
    """Compute the percentages of actual, estimated and missing reads, and a follow-up flag, per event and file.

    An account's expected and missing reads are weighted by its meter count, unless ``once_per_account`` is set.
    """
    meter_count = F.count_distinct("meter_id")
    weight = (
        F.lit(1)
        if once_per_account
        else meter_count + F.max(F.isnull("meter_id").cast("int"))
    )
    expected_aggs = [
        (meter_count * SLOTS_PER_FILE).alias("owed"),
        F.when(F.isnotnull(ACCOUNT_COL), weight).alias("weight"),
    ]
    per_account = (
        reads.filter(F.isnotnull("event_id"))
        .groupBy(*ACCOUNT_FILE_KEY)
        .agg(*_read_count_aggs(), *expected_aggs)
    )
    total_rows = F.sum("rows")
    actual = F.sum("actual")
    estimated = F.sum("estimated")
    expected = F.sum(F.col("weight") * F.col("owed"))
    missing = F.sum(F.col("weight") * (F.col("owed") - F.col("rows")))
    return per_account.groupBy("event_id", "source_file").agg(
        total_rows.alias("total_interval_rows"),
        actual.alias("actual_reads"),
        estimated.alias("estimated_reads"),
        missing.alias("total_missing_intervals"),
        percent(actual, total_rows, 1).alias("pct_actual"),
        percent(estimated, total_rows, 1).alias("pct_estimated"),
        percent(missing, expected, 1).alias("pct_missing"),
        null_to_false(percent(missing, expected) > FOLLOW_UP_THRESHOLD_PCT)
        .cast("int")
        .alias("needs_manual_followup"),
    )


def summarize_quality_by_event(
    reads: DataFrame, once_per_account: bool = False
) -> DataFrame:
    """Compute the percentages of actual, estimated and missing reads, and a follow-up flag, per event.

    The actual and estimated percentages are relative to reads with non-null usage. Each meter contributes its whole
    account's completeness counts from the first file it appears in, or only its own if ``once_per_account`` is set.
    """
    event_reads = reads.filter(F.isnotnull("event_id"))
    file_counts = event_reads.groupBy(*ACCOUNT_FILE_KEY, "meter_id").agg(
        F.struct(*_read_count_aggs()).alias("n")
    )
    if once_per_account:
        file_counts = file_counts.withColumns(
            {
                "meters": F.isnotnull("meter_id").cast("bigint"),
                "received": F.col("n.rows"),
            }
        )
    else:
        account_aggs = [
            F.count("meter_id").alias("meters"),
            F.sum("n.rows").alias("received"),
        ]
        file_counts = with_group_totals(
            file_counts, ACCOUNT_FILE_KEY, *account_aggs, spread_by=["meter_id"]
        )
    first_file = F.min(
        F.when(F.isnotnull(ACCOUNT_COL), F.struct("source_file", "meters", "received"))
    )
    per_meter = file_counts.groupBy(*METER_EVENT_KEYS).agg(
        *(
            F.sum(f"n.{name}").alias(name)
            for name in ("with_usage", "actual", "estimated")
        ),
        first_file.alias("first"),
    )
    total_rows = F.sum("with_usage")
    actual = F.sum("actual")
    estimated = F.sum("estimated")
    expected = null_to_zero(F.sum("first.meters")) * SLOTS_PER_FILE
    missing = expected - null_to_zero(F.sum("first.received"))
    return per_meter.groupBy("event_id").agg(
        total_rows.alias("total_rows"),
        actual.alias("actual_reads"),
        estimated.alias("estimated_reads"),
        expected.alias("expected_intervals"),
        missing.alias("missing_intervals"),
        percent(actual, total_rows, 1).alias("pct_actual"),
        percent(estimated, total_rows, 1).alias("pct_estimated"),
        percent(missing, expected, 1).alias("pct_missing"),
        null_to_false(percent(missing, expected) > FOLLOW_UP_THRESHOLD_PCT).alias(
            "needs_followup"
        ),
    )


def weakest_zones(reads: DataFrame, signups: DataFrame, limit: int = 8) -> DataFrame:
    """Return the zones with the highest share of estimated reads. An account's zone comes from its first sign-up."""
    zone_keys = ["utility_zone", "iso_market"]
    account_zones = (
        get_first_signup_per_account(signups)
        .filter(all_not_null(*zone_keys))
        .select(ACCOUNT_COL, *zone_keys)
    )
    estimated_pct = percent(F.sum("estimated"), F.sum("with_usage"))
    per_zone = (
        reads.groupBy(ACCOUNT_COL)
        .agg(*_read_count_aggs())
        .join(account_zones, ACCOUNT_COL)
        .groupBy(*zone_keys)
        .agg(
            F.sum("with_usage").alias("total_reads"),
            F.sum("actual").alias("actual_reads"),
            F.sum("estimated").alias("estimated_reads"),
            estimated_pct.alias("pct_estimated"),
            (100 - estimated_pct).alias("quality_score"),
        )
    )
    return per_zone.orderBy(F.asc_nulls_last("quality_score"), *zone_keys).limit(limit)


def find_missing_read_gaps(raw_reads: DataFrame, events: DataFrame) -> DataFrame:
    """Find each run of consecutive expected slots that is missing from every file, per meter and event.

    Reads are pre-aggregated into a bitmask with one bit per slot before the shuffle, and gaps are derived from it.
    """
    event_start = wall_clock(
        F.concat("event_date", F.lit(" "), "event_start_time", F.lit(":00"))
    )
    schedule = events.select(
        "event_id",
        (event_start - minute_interval(SLOTS_BEFORE_EVENT * SLOT_MINUTES)).alias(
            "first_slot"
        ),
    )

    seconds = F.col("seconds")
    slot_seconds = SLOT_MINUTES * 60
    is_expected_slot = (seconds % slot_seconds == 0) & seconds.between(
        0, (SLOTS_PER_FILE - 1) * slot_seconds
    )
    slot_bit = F.when(
        is_expected_slot,
        F.call_function("shiftleft", F.lit(1), (seconds / slot_seconds).cast("int")),
    )
    # A sentinel bit after the last slot terminates a gap that extends to the end of the file.
    sentinel_bit = 1 << SLOTS_PER_FILE
    slot_masks = (
        raw_reads.filter((F.col(ACCOUNT_COL) != "") & (F.col("meter_id") != ""))
        .join(F.broadcast(schedule.filter(F.isnotnull("first_slot"))), "event_id")
        .withColumn(
            "seconds",
            (wall_clock("interval_start_local") - F.col("first_slot")).cast("bigint"),
        )
        .groupBy(*METER_EVENT_KEYS, "first_slot")
        .agg(null_to_zero(F.bit_or(slot_bit)).bitwiseOR(sentinel_bit).alias("present"))
    )

    slot = F.col("slot")
    is_gap_start = (F.bit_get("present", slot) == 0) & (
        F.bit_get(F.col("present") * 2 + 1, slot) == 1
    )
    shifted_mask = F.call_function("shiftright", F.col("present"), F.col("slot"))
    gap_length = F.bit_count(shifted_mask.bitwiseAND(-shifted_mask) - 1)
    return (
        slot_masks.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_FILE - 1)))
        )
        .filter(is_gap_start)
        .select(
            *METER_EVENT_KEYS,
            (F.col("first_slot") + minute_interval(slot * SLOT_MINUTES)).alias(
                "gap_start"
            ),
            (
                F.col("first_slot")
                + minute_interval((slot + gap_length) * SLOT_MINUTES)
            ).alias("gap_end"),
            gap_length.cast("bigint").alias("missing_slots"),
            (slot + gap_length > SLOTS_BEFORE_EVENT).alias("touches_event"),
        )
    )


def count_reads_lost_to_dedupe(raw_reads: DataFrame) -> DataFrame:
    """Count, per meter, the reads dropped as duplicates because another meter on the account had the same time and usage."""
    duplicated = dedupe_reads(
        raw_reads.select(*READ_KEY, "source_file", "meter_id")
    ).filter(F.col("copies") > 1)
    retained_reads = duplicated.select(*READ_KEY, F.col("meter_id").alias("kept_meter"))
    distinct_reads = normalize_reads(raw_reads).select(*READ_KEY, "meter_id").distinct()
    dropped_reads = skew_join(
        distinct_reads,
        retained_reads,
        READ_KEY,
        "left_semi",
        F.col("meter_id") != F.col("kept_meter"),
    )
    return dropped_reads.groupBy(*METER_KEYS).agg(
        F.count("*").alias("lost_reads"), exact_sum("usage_kwh").alias("lost_kwh")
    )
