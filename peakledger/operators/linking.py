"""Link sign-ups to customers, programs, thermostats, meter usage and grid demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.accounts import (
    exact_account,
    zero_pad_account,
    strip_leading_zeros,
)
from peakledger.functions.columns import all_not_null, null_to_zero
from peakledger.metering import ACCOUNT_COL, ACCOUNT_EVENT_KEYS
from peakledger.operators.keyed import (
    NUM_SALT_BUCKETS,
    HotKeys,
    last_per_key,
    salted_join,
    skew_join,
)
from peakledger.operators.sieve import prefilter_by_keys
from peakledger.operators.usage import participation_aggs
from peakledger.sources.scratch import materialize

EXACT = "exact"
ZERO_FIX = "padded_zero_fix"
UNMATCHED = "unmatched"
LINK_ACCOUNT = "link_account_id"

MASTER_COLUMNS = (
    "customer_id",
    "device_serial",
    "signup_date",
    "partner_name",
    "utility_zone",
    "iso_market",
    "program_name",
    "enrollment_status",
    "enrolled_date",
    "thermostat_model",
    "capacity_kw",
    "events_participated",
    "avg_kw_reduced_per_event",
    "enrollment_funnel_stage",
    "device_last_seen",
    "runtime_30day_avg",
    "grid_demand_at_dispatch",
    "match_confidence",
    "device_unmatched",
    ACCOUNT_COL,
    LINK_ACCOUNT,
    "customer_email",
    "program_id",
    "program_type",
    "peak_dispatch_events",
)


def build_account_index(customers: DataFrame) -> DataFrame:
    """Index the CRM's account numbers by their value without leading zeros.

    ``spellings`` lists each variant with its lowest customer ID. Variants differ only in their number of leading
    zeros, so the list stays short however many customers share the account.
    """
    accounts = customers.select(
        exact_account("utility_account_number").alias("account"), "customer_id"
    )
    owners = (
        accounts.filter(F.isnotnull("account"))
        .groupBy("account")
        .agg(F.min("customer_id").alias("customer_id"))
    )
    return owners.groupBy(strip_leading_zeros("account").alias("account_key")).agg(
        F.collect_list(F.struct("account", "customer_id")).alias("spellings")
    )


def _match_tier(signup_account: Column, crm_account: Column) -> Column:
    """Rank the match between two variants of an account number.

    The tier is 1 for an exact match, 2 if the CRM value lost leading zeros, 3 if it has any, and null otherwise.
    """
    padded = zero_pad_account(crm_account)
    return (
        F.when(crm_account == signup_account, 1)
        .when((padded != crm_account) & (padded == zero_pad_account(signup_account)), 2)
        .when(crm_account.startswith("0") & (crm_account != "0"), 3)
    )


def link_customers(signups: DataFrame, customers: DataFrame) -> DataFrame:
    """Link each sign-up to the customer whose account number matches best, keeping unmatched sign-ups.

    Accounts that match in any tier are equal without their leading zeros, so a single join finds all candidates.
    """
    normalized = signups.select(
        "device_serial",
        "partner_name",
        "customer_email",
        exact_account(ACCOUNT_COL).alias(ACCOUNT_COL),
        "utility_zone",
        "iso_market",
        "thermostat_model",
        "enrollment_date",
        "enrollment_status",
    )
    keyed = normalized.withColumn("account_key", strip_leading_zeros(ACCOUNT_COL))
    candidates = salted_join(
        keyed,
        build_account_index(customers),
        ["account_key"],
        spread_by=normalized.columns,
    )

    def rank_candidate(candidate: Column) -> Column:
        tier = _match_tier(F.col(ACCOUNT_COL), candidate["account"])
        fields = [candidate[name].alias(name) for name in ("customer_id", "account")]
        return F.when(tier.isNotNull(), F.struct(tier.alias("tier"), *fields))

    tier = F.col("best.tier")
    return candidates.withColumn(
        "best", F.array_min(F.transform("spellings", rank_candidate))
    ).select(
        *normalized.columns,
        "best.customer_id",
        F.when(tier == 1, EXACT)
        .when(tier > 1, ZERO_FIX)
        .otherwise(UNMATCHED)
        .alias("match_confidence"),
        F.coalesce("best.account", ACCOUNT_COL).alias(LINK_ACCOUNT),
    )


def _build_account_metrics(usage: DataFrame, event_context: DataFrame) -> DataFrame:
    """Aggregate participation and grid conditions during events for each metered account."""
    grid = event_context.select("event_id", "grid_demand_at_event_mwh", "is_peak")
    return (
        usage.join(F.broadcast(grid), "event_id", "left")
        .groupBy(F.col(ACCOUNT_COL).alias(LINK_ACCOUNT))
        .agg(
            *participation_aggs(),
            F.avg("grid_demand_at_event_mwh").alias("grid_demand_at_dispatch"),
            F.count_if("is_peak").alias("peak_events"),
        )
    )


def build_account_grid_context(
    linked: DataFrame, usage: DataFrame, event_context: DataFrame
) -> DataFrame:
    """Return each linked account's mean grid demand at events and peak event count, raw and weighted by sign-ups."""
    accounts = (
        linked.groupBy(LINK_ACCOUNT)
        .agg(F.count(LINK_ACCOUNT).alias("signups"))
        .filter(F.col("signups") > 0)
    )
    return accounts.join(
        _build_account_metrics(usage, event_context), LINK_ACCOUNT, "left"
    ).select(
        LINK_ACCOUNT,
        "signups",
        "grid_demand_at_dispatch",
        null_to_zero("peak_events").alias("peak_events"),
        (null_to_zero("peak_events") * F.col("signups")).alias("peak_dispatch_events"),
    )


def _funnel_stage(has_device: Column) -> Column:
    return (
        F.when(has_device & (F.col("events_participated") > 0), "active_participant")
        .when(has_device, "device_linked")
        .when(F.isnotnull("customer_id"), "enrolled_no_device")
        .otherwise("portal_only")
    )


def with_account_attributes(
    linked: DataFrame, account_metrics: DataFrame, programs: DataFrame
) -> DataFrame:
    """Enrich each linked sign-up with its account's ``signups`` count, ``account_metrics`` row and ``programs`` row.

    The link account determines the customer, so all three are first combined per account. A single salted join then
    adds them to the sign-ups, which avoids skew from landlord accounts and unmatched sign-ups.
    """
    salted = linked.withColumn(
        "salt", F.pmod(F.xxhash64(*linked.columns), F.lit(NUM_SALT_BUCKETS))
    )
    accounts = (
        salted.groupBy(LINK_ACCOUNT)
        .agg(
            F.count("*").alias("signups"),
            F.min("customer_id").alias("customer_id"),
            F.collect_set("salt").alias("salts"),
        )
        .join(account_metrics, LINK_ACCOUNT, "left")
    )
    attributes = skew_join(
        accounts, programs, ["customer_id"], spread_nulls_by=[LINK_ACCOUNT]
    )
    replicated = attributes.withColumn("salt", F.explode("salts")).drop(
        "salts", "customer_id"
    )
    return salted.join(replicated, [LINK_ACCOUNT, "salt"], "left").drop("salt")


def signup_master(
    linked: DataFrame,
    enrollments: DataFrame,
    devices: DataFrame,
    usage: DataFrame,
    event_context: DataFrame,
    peaks_per_signup: bool = True,
    hot_serials: HotKeys | None = None,
) -> DataFrame:
    """Enrich each linked sign-up with its program, thermostat, usage, grid context and funnel stage.

    ``enrollments`` holds each customer's latest enrollment and ``devices`` the thermostat rollup. Each joined table
    has one row per key, so no sign-up is dropped or duplicated. The CRM's status overrides the portal's. An account's
    peak events count once per sign-up of the account, or only once if ``peaks_per_signup`` is false.

    The device join is salted to handle skew from placeholder and null serials. These hot keys are detected in
    ``linked`` unless ``hot_serials`` is provided.
    """
    programs = enrollments.select(
        "customer_id",
        "program_id",
        "program_name",
        "program_type",
        "enrolled_date",
        "capacity_kw",
        "status",
    )
    thermostats = devices.select(
        F.col("device_id").alias("device_serial"),
        "device_last_seen",
        "runtime_30day_avg",
    )
    markets = event_context.groupBy("iso_market").agg(
        F.avg("grid_demand_at_event_mwh").alias("market_demand")
    )

    enriched = with_account_attributes(
        linked, _build_account_metrics(usage, event_context), programs
    )
    enriched = salted_join(
        enriched,
        thermostats,
        ["device_serial"],
        spread_by=linked.columns,
        hot=hot_serials,
    )
    enriched = enriched.join(F.broadcast(markets), "iso_market", "left")

    has_device = F.isnotnull("device_last_seen")
    peak_weight = (
        F.col("signups") if peaks_per_signup else F.when(F.isnotnull(LINK_ACCOUNT), 1)
    )
    return enriched.withColumns(
        {
            "signup_date": F.col("enrollment_date"),
            "enrollment_status": F.coalesce("status", "enrollment_status"),
            "device_unmatched": ~has_device,
            "enrollment_funnel_stage": _funnel_stage(has_device),
            "grid_demand_at_dispatch": F.coalesce(
                "grid_demand_at_dispatch", "market_demand"
            ),
            "peak_dispatch_events": null_to_zero("peak_events") * peak_weight,
        }
    ).select(*MASTER_COLUMNS)


def event_master(master: DataFrame, reads: DataFrame) -> DataFrame:
    """Return one row per customer and event with reads, holding the customer's latest sign-up and the read count.

    All of a customer's sign-ups share a link account, so the latest is selected before joining the events. This
    avoids a fan-out between a landlord's sign-ups and events.

    Customers without reads are filtered out before any shuffle. This triggers jobs and scans ``master`` twice, so
    ``master`` should be materialized.
    """
    primary_order = ["signup_date", "device_serial"]
    order = primary_order + [
        name for name in MASTER_COLUMNS if name not in ("customer_id", *primary_order)
    ]
    read_counts = (
        reads.filter(all_not_null(*ACCOUNT_EVENT_KEYS))
        .groupBy(F.col(ACCOUNT_COL).alias(LINK_ACCOUNT), "event_id")
        .agg(F.count("*").alias("interval_rows"))
    )
    read_counts = materialize(read_counts, "metered-accounts")
    matched = master.filter(F.isnotnull("customer_id"))
    # A duplicated customer ID may have several accounts, and the latest sign-up must be selected across all of them.
    candidates = prefilter_by_keys(
        matched, read_counts, [LINK_ACCOUNT], read_counts.count()
    ).select("customer_id")
    candidates = materialize(candidates, "metered-customers")
    latest = last_per_key(
        prefilter_by_keys(matched, candidates, ["customer_id"], candidates.count()),
        ["customer_id"],
        order,
    )
    return skew_join(latest, read_counts, [LINK_ACCOUNT], "inner").select(
        *MASTER_COLUMNS, "event_id", "interval_rows"
    )


def compute_match_rates(master: DataFrame) -> DataFrame:
    """Return the matched and unmatched sign-up counts and the match rate for each linking step."""
    steps = {
        "customer": F.isnotnull("customer_id"),
        "customer_exact": F.col("match_confidence") == EXACT,
        "customer_zero_fix": F.col("match_confidence") == ZERO_FIX,
        "program": F.isnotnull("program_id"),
        "device": ~F.col("device_unmatched"),
        "usage": F.isnotnull("events_participated"),
        "grid": F.isnotnull("grid_demand_at_dispatch"),
    }
    counts = master.agg(
        F.count("*").alias("rows_in"),
        *(F.count_if(cond).alias(step) for step, cond in steps.items()),
    )
    return counts.unpivot("rows_in", list(steps), "step", "matched_rows").select(
        "step",
        "rows_in",
        "matched_rows",
        (F.col("rows_in") - F.col("matched_rows")).alias("unmatched_rows"),
        null_to_zero(F.try_divide("matched_rows", "rows_in")).alias("match_rate"),
    )


def count_unmatched_signups(master: DataFrame, *groups: str) -> DataFrame:
    """Count sign-ups without a customer, a thermostat or meter usage, overall or grouped by ``groups``."""
    return master.groupBy(*groups).agg(
        F.count("*").alias("signups"),
        F.count_if(F.isnull("customer_id")).alias("without_customer"),
        F.count_if("device_unmatched").alias("without_device"),
        F.count_if(F.isnull("events_participated")).alias("without_usage"),
    )


def count_by_funnel_stage(master: DataFrame, event_rows: DataFrame) -> DataFrame:
    """Count sign-ups and event master rows for each funnel stage."""
    stage_col = "enrollment_funnel_stage"
    signups = master.select(stage_col, F.lit(1).alias("signup"))
    combined = signups.unionByName(
        event_rows.select(stage_col, "event_id"), allowMissingColumns=True
    )
    return combined.groupBy(stage_col).agg(
        F.count("signup").alias("signups"), F.count("event_id").alias("event_rows")
    )
