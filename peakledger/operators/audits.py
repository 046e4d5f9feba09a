"""Data quality reports for the cleaning stage, as rows of ``(source, kind, metric, n)``.

The kinds are ``rows`` (input and output counts), ``found`` (defects in the raw data), ``fixed`` (defects repaired by
cleaning) and ``review`` (issues that need manual review). Each audit reads its source once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.accounts import ACCOUNT_DIGITS
from peakledger.functions.columns import all_not_null, null_to_zero
from peakledger.functions.dates import from_epoch_seconds
from peakledger.functions.text import FALSE_WORDS, TRUE_WORDS, normalize_serial, matches
from peakledger.metering import ACCOUNT_EVENT_KEYS
from peakledger.operators.crm import find_shared_emails
from peakledger.operators.reads import (
    ACCOUNT_FILE_KEY,
    completeness_aggs,
    dedupe_reads,
    fill_utc,
    parse_and_flag_reads,
    is_estimated,
)
from peakledger.operators.signups import standardize_signups
from peakledger.operators.telemetry import is_valid_response

# Known non-canonical variants of the "active" status sent by partners.
ACTIVE_VARIANTS = ("ACTIVE", "Active", "Enrolled", "enrolled")


def _build_audit_report(
    df: DataFrame, source: str, **metrics_by_kind: Mapping[str, Column]
) -> DataFrame:
    """Compute all metrics over ``df`` in a single aggregation and unpivot them to one row per metric."""
    metric_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(metric).alias("metric"),
            null_to_zero(agg_expr).alias("n"),
        )
        for kind, metrics in metrics_by_kind.items()
        for metric, agg_expr in metrics.items()
    ]
    return df.agg(F.array(*metric_structs).alias("lines")).select(
        F.lit(source).alias("source"), F.inline("lines")
    )


def _sum_if(condition: Column, col_name: str) -> Column:
    return F.sum(F.when(condition, F.col(col_name)))


def _sum_columns(*col_names: str) -> dict[str, Column]:
    return {name: F.sum(name) for name in col_names}


def audit_signups(raw: DataFrame) -> DataFrame:
    """Report defects in the sign-up export, fixes applied by cleaning and issues that need review."""
    flags = {
        "recognised_dates": matches(
            "enrollment_date", r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}"
        ),
        "status_variants": F.col("enrollment_status").isin(*ACTIVE_VARIANTS),
        "underscore_serials": F.col("device_serial").contains("_"),
        "boolean_spellings": F.lower("signup_incentive_paid").isin(
            *TRUE_WORDS, *FALSE_WORDS
        ),
        "statuses_mapped": F.lower("enrollment_status").isin("active", "enrolled"),
    }
    flagged = standardize_signups(raw.withColumns(flags))
    deduplicated = flagged.groupBy(
        *(name for name in flagged.columns if name not in flags)
    ).agg(
        F.count("*").alias("copies"), *(F.count_if(name).alias(name) for name in flags)
    )
    return _build_audit_report(
        deduplicated,
        "portal",
        rows={"rows_in": F.sum("copies"), "rows_out": F.count("*")},
        found={
            **_sum_columns(
                "recognised_dates",
                "status_variants",
                "underscore_serials",
                "boolean_spellings",
            ),
            "short_accounts": _sum_if(F.col("missing_leading_zero_flag"), "copies"),
            "duplicate_rows": _sum_if(F.col("copies") > 1, "copies"),
        },
        fixed={
            "dates_parsed": _sum_if(F.isnotnull("enrollment_date"), "copies"),
            **_sum_columns("statuses_mapped"),
            "duplicates_removed": F.sum("copies") - F.count("*"),
        },
        review={
            "missing_emails": F.count_if(F.isnull("customer_email")),
            "missing_dates": F.count_if(F.isnull("enrollment_date")),
            "missing_statuses": F.count_if(F.isnull("enrollment_status")),
            "missing_serials": F.count_if(F.isnull("device_serial")),
        },
    )


def audit_crm(
    customers: DataFrame, enrollments: DataFrame, *other_tables: DataFrame
) -> DataFrame:
    """Report shared emails, short account numbers and non-standard enrollment values.

    ``other_tables`` contribute only to the row counts.
    """
    record_marker = F.lit(1).alias("record")
    combined = (
        customers.select(
            record_marker,
            (null_to_zero(F.length("utility_account_number")) < ACCOUNT_DIGITS).alias(
                "is_short"
            ),
        )
        .unionByName(
            find_shared_emails(customers).select("customers"), allowMissingColumns=True
        )
        .unionByName(
            enrollments.select(record_marker, "capacity_kw", "enrolled_date", "notes"),
            allowMissingColumns=True,
        )
    )
    for table in other_tables:
        combined = combined.unionByName(
            table.select(record_marker), allowMissingColumns=True
        )
    return _build_audit_report(
        combined,
        "crm",
        rows={"rows_in": F.count("record"), "rows_out": F.count("record")},
        found={
            "shared_emails": F.sum("customers"),
            "short_accounts": F.count_if("is_short"),
            "capacities_with_unit": F.count_if(F.lower("capacity_kw").contains("kw")),
            "dates_with_time": F.count_if(F.col("enrolled_date").contains("T")),
        },
        review={"enrollments_with_notes": F.count_if(F.col("notes") != "")},
    )


def audit_devices(responses: DataFrame) -> DataFrame:
    """Report thermostats requested and returned, malformed responses and missing data in parsed device documents."""
    documents = responses.select(
        "requested",
        is_valid_response().alias("readable"),
        F.posexplode_outer("devices").alias("position", "document"),
    ).select("requested", "readable", "position", "document.*")
    is_document = F.isnotnull("position")
    is_first_in_response = null_to_zero("position") == 0
    n_history_days = null_to_zero(F.array_size("runtime_history"))
    per_device = (
        documents.withColumn(
            "flat_rows", F.when(is_document, F.greatest(n_history_days, F.lit(1)))
        )
        .groupBy(normalize_serial("device_id").alias("serial"))
        .agg(
            _sum_if(is_first_in_response & F.col("readable"), "requested").alias(
                "rows_in"
            ),
            F.sum("flat_rows").alias("rows_out"),
            F.count_if(~F.col("readable")).alias("unreadable_responses"),
            F.count_if(is_document).alias("devices_returned"),
            F.count_if(is_document & (n_history_days == 0)).alias("empty_histories"),
            F.count(from_epoch_seconds("last_seen_timestamp")).alias("times_converted"),
            F.count_if(F.col("device_id").contains("_")).alias("underscore_ids"),
            F.count("location.state").alias("located"),
            _sum_if(matches("firmware_version", r"\d+\.\d+"), "flat_rows").alias(
                "numeric_firmware_rows"
            ),
            _sum_if(F.isnull("firmware_version"), "flat_rows").alias(
                "missing_firmware_rows"
            ),
        )
    )
    return _build_audit_report(
        per_device,
        "devices",
        rows=_sum_columns("rows_in", "rows_out"),
        found=_sum_columns(
            "unreadable_responses", "devices_returned", "empty_histories"
        ),
        fixed=_sum_columns("times_converted", "underscore_ids"),
        review={
            "devices_without_location": F.count_if(
                F.isnotnull("serial") & (F.col("located") == 0)
            ),
            **_sum_columns("numeric_firmware_rows", "missing_firmware_rows"),
        },
    )


def audit_reads(raw: DataFrame) -> DataFrame:
    """Report duplicate, negative, estimated and incomplete meter reads, and UTC timestamps filled by cleaning."""
    reads = fill_utc(
        parse_and_flag_reads(dedupe_reads(raw)).withColumn(
            "lacked_utc", F.isnull("interval_start_utc")
        )
    )
    has_utc = F.isnotnull("interval_start_utc")
    per_file = reads.groupBy(*ACCOUNT_FILE_KEY).agg(
        *completeness_aggs(),
        F.sum("copies").alias("rows_in"),
        _sum_if(F.col("copies") > 1, "copies").alias("duplicate_rows"),
        F.count_if("is_error").alias("negative_reads"),
        F.count_if("lacked_utc").alias("utc_missing"),
        F.count_if(F.col("lacked_utc") & has_utc).alias("utc_filled"),
        F.count_if(~has_utc).alias("utc_still_missing"),
        F.count_if(is_estimated()).alias("estimated_reads"),
    )
    has_gap = all_not_null(*ACCOUNT_EVENT_KEYS) & (
        F.col("intervals_actual") < F.col("intervals_expected")
    )
    rows_out = F.sum("intervals_actual")
    return _build_audit_report(
        per_file,
        "reads",
        rows={"rows_in": F.sum("rows_in"), "rows_out": rows_out},
        found={
            **_sum_columns("duplicate_rows", "negative_reads", "utc_missing"),
            "groups_with_gaps": F.count_if(has_gap),
        },
        fixed={
            "duplicates_removed": F.sum("rows_in") - rows_out,
            **_sum_columns("utc_filled"),
        },
        review=_sum_columns("utc_still_missing", "estimated_reads"),
    )


def audit_grid(grid: DataFrame) -> DataFrame:
    """Report row counts for grid demand. Cleaning does not drop any rows."""
    return _build_audit_report(
        grid, "grid", rows={"rows_in": F.count("*"), "rows_out": F.count("*")}
    )
