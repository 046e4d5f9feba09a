"""Data quality checks for issues that cleaning does not catch: late files, spikes, time zones and feed mismatches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null, null_to_zero
from peakledger.functions.dates import wall_clock
from peakledger.functions.numbers import denoised, exact_sum, is_finite, round_half_up
from peakledger.metering import METER_KEYS, METER_EVENT_KEYS, METER_SLOT_KEYS
from peakledger.operators import merges
from peakledger.operators.keyed import first_per_key, with_group_totals
from peakledger.operators.reach import prune_history, build_history_requirements
from peakledger.operators.reads import METER_TIME_ZONE, normalize_reads, validate_reads
from peakledger.sources.history import History
from peakledger.sources.scratch import materialize

# Candidate time zones for a meter.
CANDIDATE_ZONES = (
    METER_TIME_ZONE,
    "America/Chicago",
    "America/Denver",
    "America/Los_Angeles",
)

# A read is a spike if it exceeds this many times the mean of its meter's other reads for the event.
SPIKE_FACTOR = 5
# Lower bound on that mean, so that an idle meter's spike is flagged but its first normal read is not.
IDLE_KWH = 0.1


def summarize_file_deliveries(raw_reads: DataFrame) -> DataFrame:
    """Return each meter file's arrival delay, in days since its last read, and a breakdown of its valid rows.

    A row is either the first read for its meter and interval, a correction with a new usage value, or a duplicate.
    """
    file_cols = ["received_at", "source_file"]
    valid_reads = (
        validate_reads(raw_reads)
        .filter(F.isnull("reason"))
        .select(*METER_SLOT_KEYS, "usage_kwh", *file_cols)
    )
    first_per_value = first_per_key(
        valid_reads, [*METER_SLOT_KEYS, "usage_kwh"], file_cols
    ).drop("usage_kwh")
    first_per_slot = first_per_key(first_per_value, METER_SLOT_KEYS, file_cols)
    counts = (
        valid_reads.groupBy(*file_cols)
        .agg(
            F.count("*").alias("rows"), F.max("local_ts").cast("date").alias("last_day")
        )
        .unionByName(
            first_per_value.groupBy(*file_cols).agg(F.count("*").alias("values")),
            allowMissingColumns=True,
        )
        .unionByName(
            first_per_slot.groupBy(*file_cols).agg(F.count("*").alias("slots")),
            allowMissingColumns=True,
        )
    )
    row_count, value_count, slot_count = (
        null_to_zero(F.sum(name)) for name in ("rows", "values", "slots")
    )
    return counts.groupBy("source_file", "received_at").agg(
        F.datediff(F.col("received_at").cast("date"), F.max("last_day")).alias(
            "days_late"
        ),
        row_count.alias("usable_rows"),
        slot_count.alias("first_reads"),
        (value_count - slot_count).alias("corrections"),
        (row_count - value_count).alias("repeats"),
    )


def detect_usage_spikes(
    reads: DataFrame, factor: float = SPIKE_FACTOR, idle_kwh: float = IDLE_KWH
) -> DataFrame:
    """Return cleaned reads that far exceed the mean of the other reads for the same meter and event.

    A spike before the event inflates the settlement, and one during the event cancels it out. Reads with a null
    meter ID are also settled, so they are compared with the account's other null-meter reads. A group's only read
    is never flagged.
    """
    kwh = F.col("usage_kwh")
    valid_reads = reads.filter(kwh >= 0).select(
        *METER_EVENT_KEYS, "interval_start_local", "is_event_window", "usage_kwh"
    )
    # Wrap the keys in a struct for null-safe equality.
    keyed_reads = valid_reads.withColumn("meter_event", F.struct(*METER_EVENT_KEYS))
    agg_exprs = [exact_sum(kwh).alias("total_kwh"), F.count("*").alias("reads")]
    leave_one_out_mean = F.try_divide(F.col("total_kwh") - kwh, F.col("reads") - 1)
    return (
        with_group_totals(
            keyed_reads,
            ["meter_event"],
            *agg_exprs,
            spread_by=["interval_start_local", "usage_kwh"]
        )
        .filter(
            (F.col("reads") > 1)
            & (
                denoised(kwh - factor * F.greatest(leave_one_out_mean, F.lit(idle_kwh)))
                > 0
            )
        )
        .select(*valid_reads.columns, leave_one_out_mean.alias("typical_kwh"))
    )


def infer_meter_time_zones(
    raw_reads: DataFrame, zones: Sequence[str] = CANDIDATE_ZONES
) -> DataFrame:
    """Find the time zone matching the most local/UTC timestamp pairs per meter, and count rows missing UTC.

    Cleaning fills missing UTC timestamps using one zone for all meters. Join ``time_zone`` to the raw reads to pass
    it a per-meter zone instead. ``time_zone`` is null if no pair matches any zone. Ties go to the earlier entry in
    ``zones``.
    """
    reads = normalize_reads(raw_reads).filter(all_not_null(*METER_KEYS))
    reads = reads.withColumns(
        {
            "local": wall_clock("interval_start_local"),
            "utc": wall_clock("interval_start_utc"),
        }
    )
    zone_matches = (
        F.convert_timezone(F.lit("UTC"), F.lit(zone), "utc") == F.col("local")
        for zone in zones
    )
    match_counts = F.array(*map(F.count_if, zone_matches))
    max_matches = F.array_max(match_counts)
    best_zone = F.element_at(
        F.lit(list(zones)), F.array_position(match_counts, max_matches).cast("int")
    )
    return reads.groupBy(*METER_KEYS).agg(
        F.when(max_matches > 0, best_zone).alias("time_zone"),
        F.count_if(all_not_null("local", "utc")).alias("timed_rows"),
        max_matches.alias("agreeing_rows"),
        F.count_if(F.isnull("interval_start_utc")).alias("rows_without_utc"),
    )


def reconcile_feeds(
    raw_reads: DataFrame, history: History, tolerance_kwh: float = 0.001
) -> DataFrame:
    """Count the intervals that match, differ or appear in only one feed, per meter and event.

    Actual usage comes from the event files and baselines from the history, so a mismatch between the two looks
    like a change in load. The latest version of each read in the files is compared with the history's mean, from
    the meter's first read of the event to its last. Both feeds include negative usage. ``file_kwh`` and
    ``history_kwh`` cover only intervals present in both. Each feed is reduced to one value per interval before
    the union.
    """
    versions = merges.to_read_versions(
        validate_reads(raw_reads).filter(F.isnull("reason"))
    )
    file_reads = merges.latest_reads(versions).select(
        *METER_SLOT_KEYS, F.col("usage_kwh").alias("filed")
    )
    file_reads = materialize(file_reads, "latest-reads")
    spans = file_reads.groupBy(*METER_EVENT_KEYS).agg(
        F.min("local_ts").alias("first"), F.max("local_ts").alias("last")
    )
    spans = materialize(spans, "read-spans")
    history_reads = (
        prune_history(
            history, build_history_requirements(spans, F.col("first"), F.col("last"))
        )
        .filter(is_finite("usage_kwh"))
        .groupBy(*METER_KEYS, F.col("interval_start_local").alias("local_ts"))
        .agg(F.avg("usage_kwh").alias("logged"))
        .join(spans, list(METER_KEYS))
        .filter(F.col("local_ts").between(F.col("first"), F.col("last")))
        .select(*METER_SLOT_KEYS, "logged")
    )

    file_kwh = F.col("filed")
    history_kwh = F.col("logged")
    is_match = round_half_up(F.abs(file_kwh - history_kwh), 6) <= tolerance_kwh
    in_both = all_not_null(file_kwh, history_kwh)
    return (
        file_reads.unionByName(history_reads, allowMissingColumns=True)
        .repartition(*METER_EVENT_KEYS)
        .groupBy(*METER_SLOT_KEYS)
        .agg(F.max(file_kwh).alias("filed"), F.max(history_kwh).alias("logged"))
        .groupBy(*METER_EVENT_KEYS)
        .agg(
            F.count_if(is_match).alias("agreeing"),
            F.count_if(~is_match).alias("differing"),
            F.count_if(file_kwh.isNotNull() & history_kwh.isNull()).alias("file_only"),
            F.count_if(file_kwh.isNull() & history_kwh.isNotNull()).alias(
                "history_only"
            ),
            exact_sum(F.when(in_both, file_kwh)).alias("file_kwh"),
            exact_sum(F.when(in_both, history_kwh)).alias("history_kwh"),
        )
    )
