"""Export jobs for downstream teams: gap-filled meter series, an account crosswalk and the report pack.

These jobs always read from the raw sources. ``store_dir`` only sets the output location; if omitted, a new
directory is created under the cluster's shared directory.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakledger.functions.accounts import normalize_account
from peakledger.functions.dates import parse_iso_date, minute_of_day, wall_clock
from peakledger.functions.numbers import is_valid_usage
from peakledger.metering import (
    ACCOUNT_COL,
    METER_KEYS,
    METER_EVENT_KEYS,
    METER_SLOT_KEYS,
    SLOT_MINUTES,
    SLOTS_BEFORE_EVENT,
    SLOTS_PER_FILE,
)
from peakledger.operators import funnels, growth, incentives, linking, read_quality
from peakledger.operators.events import event_delivery
from peakledger.operators.reach import hour_mask, prune_history
from peakledger.operators.reads import normalize_reads
from peakledger.operators.signups import clean_signups
from peakledger.plans.enrollment import REPORTING_DATE
from peakledger.plans.parallel import run_in_parallel
from peakledger.plans.tables import Inputs, Tables, open_inputs
from peakledger.sources.files import join_path
from peakledger.sources.scratch import materialize, new_scratch_path
from peakledger.sources.store import DatasetStore

# Dataset name of the crosswalk, and path prefix of the report pack.
CROSSWALK = "account_crosswalk"
PACK = "reports/pack"

# Gap-filled meter series


def _build_interpolated_series(raw_reads: DataFrame, events: DataFrame) -> DataFrame:
    """Return every expected 15-minute slot per meter and event, with received or interpolated usage where available.

    Read versions are partially aggregated before the first shuffle, so the windows see one row per slot regardless
    of resubmissions. The event schedule does not grow with the number of meters, so it is broadcast.
    """
    event_start = wall_clock(
        F.concat("event_date", F.lit(" "), "event_start_time", F.lit(":00"))
    )
    lead_time = F.make_dt_interval(mins=F.lit(SLOTS_BEFORE_EVENT * SLOT_MINUTES))
    schedule = events.select(
        "event_id", (event_start - lead_time).alias("first_slot")
    ).filter(F.isnotnull("first_slot"))

    # Off-schedule reads get a null slot, but are kept so that their meter still gets a series.
    seconds = F.col("seconds")
    slot_seconds = SLOT_MINUTES * 60
    is_expected = (seconds % slot_seconds == 0) & seconds.between(
        0, (SLOTS_PER_FILE - 1) * slot_seconds
    )
    latest_reads = (
        normalize_reads(raw_reads)
        .dropna(subset=list(METER_KEYS))
        .join(F.broadcast(schedule), "event_id")
        .withColumn(
            "seconds",
            (wall_clock("interval_start_local") - F.col("first_slot")).cast("bigint"),
        )
        .groupBy(
            *METER_EVENT_KEYS,
            "first_slot",
            F.when(is_expected, (seconds / slot_seconds).cast("int")).alias("slot"),
        )
        .agg(
            F.max(F.struct("received_at", "source_file", "usage_kwh"))[
                "usage_kwh"
            ].alias("sent_kwh")
        )
    )

    slot, sent_kwh = F.col("slot"), F.col("sent_kwh")
    defect = (
        F.when(~F.map_contains_key("sent", slot), "absent")
        .when(sent_kwh.isNull(), "null_usage")
        .when(sent_kwh < 0, "negative")
    )
    expected_slots = (
        latest_reads.groupBy(*METER_EVENT_KEYS, "first_slot")
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(slot.isNotNull(), F.struct(slot, sent_kwh)))
            ).alias("sent")
        )
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_FILE - 1))))
        .withColumn("sent_kwh", F.col("sent")[slot])
        .withColumns({"defect": defect, "in_event": slot >= SLOTS_BEFORE_EVENT})
    )

    # Load drops when the event starts, so partition by in_event to avoid interpolating across that boundary.
    window = Window.partitionBy(*METER_EVENT_KEYS, "first_slot", "in_event").orderBy(
        "slot"
    )
    valid_read = F.when(F.isnull("defect"), F.struct(slot, sent_kwh))
    neighbours = {
        "before": F.last(valid_read, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "after": F.first(valid_read, ignorenulls=True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    }
    weight = (slot - F.col("before.slot")) / (
        F.col("after.slot") - F.col("before.slot")
    )
    interpolated = (
        F.col("before.sent_kwh")
        + (F.col("after.sent_kwh") - F.col("before.sent_kwh")) * weight
    )
    return expected_slots.withColumns(neighbours).select(
        *METER_EVENT_KEYS,
        (F.col("first_slot") + F.make_dt_interval(mins=slot * SLOT_MINUTES)).alias(
            "local_ts"
        ),
        F.when(F.isnull("defect"), sent_kwh).otherwise(interpolated).alias("usage_kwh"),
        F.when(F.isnull("defect"), "received")
        .when(interpolated.isNotNull(), "interpolated")
        .alias("method"),
        "defect",
    )


def _compute_typical_usage(
    gaps: DataFrame, history: DataFrame, events: DataFrame, history_days: int
) -> DataFrame:
    """For each gap with history, return the meter's mean usage at that time of day on recent non-event days."""
    gap_slots = gaps.select(
        *METER_SLOT_KEYS,
        F.col("local_ts").cast("date").alias("gap_day"),
        minute_of_day("local_ts").alias("minute"),
    )
    lookback_ranges = gap_slots.select(
        *METER_KEYS,
        F.date_sub("gap_day", history_days).alias("first_day"),
        F.date_sub("gap_day", 1).alias("last_day"),
        hour_mask(F.hour("local_ts")).alias("hours"),
    )
    read_ts = F.col("interval_start_local")
    non_event_reads = (
        prune_history(history, lookback_ranges)
        .filter(is_valid_usage("usage_kwh"))
        .select(
            *METER_KEYS,
            read_ts.cast("date").alias("day"),
            minute_of_day(read_ts).alias("minute"),
            "usage_kwh",
        )
        .join(
            F.broadcast(events.select(parse_iso_date("event_date").alias("day"))),
            "day",
            "left_anti",
        )
    )
    return (
        non_event_reads.join(gap_slots, [*METER_KEYS, "minute"])
        .filter(F.datediff("gap_day", "day").between(1, history_days))
        .groupBy(*METER_SLOT_KEYS)
        .agg(F.avg("usage_kwh").alias("usage_kwh"))
    )


def estimate_missing_reads(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    history_days: int = 45,
) -> DataFrame:
    """Return a full series of 24 reads per meter and event, imputing and flagging missing or invalid reads.

    Only the latest version of each read is used. ``defect`` records the problem, if any: ``absent``,
    ``null_usage`` or ``negative``. ``method`` records the first of these that applies:

    - ``received``: the reported value, regardless of its flags.
    - ``interpolated``: linear interpolation between the nearest valid reads, both before or both during the event.
    - ``history``: the meter's mean at that time of day over the previous ``history_days`` days, excluding event days.
    - ``unfilled``: no estimate is available, so usage is null.

    Estimates are never derived from other estimates. Reads without an account, a meter or an event with a parseable
    start time produce no series. Nothing is written to ``store_dir``.
    """
    raw = open_inputs(spark, inputs)
    events = raw.read("dr_events")

    # The remaining gaps determine how much history is scanned, so materialize the series to compute it only once.
    series = materialize(
        _build_interpolated_series(raw.read("meter_reads"), events), "meter-series"
    )

    gaps = series.filter(F.isnull("method")).select(*METER_SLOT_KEYS, "defect")
    typical_usage = _compute_typical_usage(
        gaps, raw.read("meter_history"), events, history_days
    )
    history_estimates = gaps.join(
        typical_usage, list(METER_SLOT_KEYS), "left"
    ).withColumn(
        "method", F.when(F.isnull("usage_kwh"), "unfilled").otherwise("history")
    )
    return series.filter(F.isnotnull("method")).unionByName(history_estimates)


# Account crosswalk


def build_account_crosswalk(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Write a crosswalk from account number variants to normalized keys, flagging the sources that contain each key.

    The output has one row per source and account string, with its source row count. The key is the string without
    surrounding whitespace, any ".0" and leading zeros; null and blank strings have no key and are dropped. The other
    columns are aggregated per key across all sources. Each run replaces the ``account_crosswalk`` dataset in
    ``store_dir``; readers see the previous version until the run completes.

    Each source is pre-aggregated by account string, so hot keys such as a landlord's account do not skew the window.
    """
    raw = open_inputs(spark, inputs)
    feeds = {
        "portal": clean_signups(raw.read("portal_signups")),
        "reads": raw.read("meter_reads"),
        "history": raw.read("meter_history"),
    }
    variants = (
        raw.read("crm_customers")
        .groupBy(F.col("utility_account_number").alias("account_text"))
        .agg(
            F.count("*").alias("source_rows"), F.min("customer_id").alias("customer_id")
        )
        .withColumn("source", F.lit("crm"))
    )
    for name, df in feeds.items():
        counts = df.groupBy(F.col(ACCOUNT_COL).alias("account_text")).agg(
            F.count("*").alias("source_rows")
        )
        variants = variants.unionByName(
            counts.withColumn("source", F.lit(name)), allowMissingColumns=True
        )

    normalized = normalize_account("account_text")
    unpadded = F.ltrim(normalized, F.lit("0"))
    source = F.col("source")
    window = Window.partitionBy("account_key")
    crosswalk = (
        variants.withColumn(
            "account_key", F.when(unpadded != "", unpadded).when(normalized != "", "0")
        )
        .withColumn("spelling", F.dense_rank().over(window.orderBy("account_text")))
        .select(
            "source",
            "account_text",
            "account_key",
            "source_rows",
            F.max(F.when(F.isnotnull("account_key"), F.col("spelling")))
            .over(window)
            .cast("long")
            .alias("spellings"),
            *(
                F.bool_or(source == name).over(window).alias(f"in_{name}")
                for name in feeds
            ),
            F.sum(F.when(source == "crm", F.col("source_rows")).otherwise(0))
            .over(window)
            .alias("customers"),
            F.min("customer_id").over(window).alias("customer_id"),
        )
        # A filter on account_key would be pushed down to the scans, normalizing every row instead of every variant.
        .filter(F.isnotnull("spellings"))
    )

    return DatasetStore(spark, store_dir).write(CROSSWALK, crosswalk)


# Report pack


def with_positions(
    rows: DataFrame, order: Sequence[Column | str], sorted_path: str
) -> DataFrame:
    """Add a consecutive, 1-based ``position`` column following ``order``, without a single-partition window.

    Rows are numbered within each range partition, then offset by the sizes of the preceding partitions. Spark
    resamples the range boundaries on every sort, so they are pinned by writing to the new directory ``sorted_path``.
    Only one count per partition is collected to the driver. ``order`` should be a total ordering, since ties are
    numbered nondeterministically.
    """
    # The lower 33 bits of this ID are the row index within the partition.
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows.orderBy(*order).select(
        F.struct("*").alias("row"),
        F.spark_partition_id().alias("range"),
        row_index.alias("place"),
    ).write.parquet(sorted_path)
    indexed_rows = rows.sparkSession.read.parquet(sorted_path)

    sizes = dict(indexed_rows.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=1,
        )
    )
    position = F.lit(offsets).cast("array<bigint>")[F.col("range")] + F.col("place")
    return indexed_rows.select("row.*", position.alias("position"))


def export_report_pack(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write the five operations reports and three summaries under ``reports/pack``, each sorted for display.

    Each report has the columns of the job with the same name, plus a 1-based ``position`` to sort by. Its files are
    written in that order too. Each run atomically replaces all eight reports, including empty ones; a failed run
    leaves the previous pack intact. Returns an index with each written row's report, position and keys as strings.
    """
    tables = Tables(open_inputs(spark, inputs))
    store = DatasetStore(spark, store_dir)

    # Report name -> (sort columns, key columns that identify a row and break ties).
    sort_specs = {
        "crm_funnel": (["stage_order"], ["stage"]),
        "weekly_registrations": (
            ["partner_name", "utility_zone", "iso_market", "week_start_date"],
            ["partner_name", "utility_zone", "iso_market", "enroll_week"],
        ),
        "event_delivery": (["event_date"], ["event_id"]),
        "read_quality_by_file": (["event_id"], ["event_id", "source_file"]),
        "settlement_reconciliation": (
            ["event_id", "customer_id"],
            ["event_id", ACCOUNT_COL, "enrollment_id"],
        ),
        "partner_footprint": (["partner_name"], ["partner_name", "area_type", "area"]),
        "funnel_stage_counts": ([F.desc("signups")], ["enrollment_funnel_stage"]),
        "settlement_by_partner": ([F.desc("total_incentive_usd")], ["segment"]),
    }

    with store.new_run() as run:
        # Each of these three tables feeds several reports, so materialize them to avoid recomputation.
        signups = tables.signups = materialize(tables.signups, "signups")
        reads = tables.reads = materialize(tables.reads, "reads")
        master = materialize(tables.signup_master, "signup-master")

        customers = tables.raw.read("crm_customers")
        reports = {
            "crm_funnel": funnels.crm_funnel(
                customers, tables.enrollments, tables.events, as_of
            ),
            "weekly_registrations": growth.count_weekly_registrations(signups),
            "event_delivery": event_delivery(
                tables.events, tables.programs, tables.enrollments
            ),
            "read_quality_by_file": read_quality.summarize_quality_by_file(reads),
            "settlement_reconciliation": tables.settle(reads),
            "partner_footprint": growth.partner_footprint(signups),
            "funnel_stage_counts": linking.count_by_funnel_stage(
                master, linking.event_master(master, reads)
            ),
            "settlement_by_partner": incentives.aggregate_incentives_by_partner(
                tables.performance, tables.programs, signups
            ),
        }
        numbering_steps = [
            partial(
                with_positions,
                reports[name],
                [*sort_cols, *key_cols],
                new_scratch_path(spark, name),
            )
            for name, (sort_cols, key_cols) in sort_specs.items()
        ]
        write_steps = [
            partial(run.write, join_path(PACK, name), report.orderBy("position"))
            for name, report in zip(
                sort_specs, run_in_parallel(spark, numbering_steps), strict=True
            )
        ]
        run_in_parallel(spark, write_steps)

    indexes = [
        store.read(join_path(PACK, name)).select(
            F.lit(name).alias("report"),
            "position",
            F.array(*(F.col(column).cast("string") for column in key_cols)).alias(
                "row_key"
            ),
        )
        for name, (_, key_cols) in sort_specs.items()
    ]
    return reduce(DataFrame.unionByName, indexes)
