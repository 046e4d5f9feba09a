"""Data quality checks. Violations are reported as DataFrame rows rather than raised as exceptions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from peakledger.functions.columns import null_to_false, null_to_zero
from peakledger.operators.signups import ACTIVE, INACTIVE, OPTED_OUT

MIN_MATCH_RATE = 0.85


@dataclass(frozen=True)
class TableRules:
    """A table's database constraints. ``foreign_keys`` maps a column to the table whose primary key it references."""

    primary_key: str
    required: Sequence[str]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    allowed_values: Mapping[str, Sequence[str]] = field(default_factory=dict)


# CRM database constraints. The tables are exported separately, so the exports can violate them.
CRM_RULES = {
    "crm_partners": TableRules(
        "partner_id", ["partner_name", "contract_start_date", "revenue_share_pct"]
    ),
    "crm_customers": TableRules("customer_id", ["full_name", "state", "created_at"]),
    "crm_programs": TableRules(
        "program_id",
        ["program_name", "iso_market", "utility_name", "program_type"],
        allowed_values={
            "program_type": ["capacity_dr", "economic_dr", "emergency_event"]
        },
    ),
    "crm_enrollments": TableRules(
        "enrollment_id",
        ["customer_id", "program_id", "partner_id", "enrolled_date", "status"],
        foreign_keys={
            "customer_id": "crm_customers",
            "program_id": "crm_programs",
            "partner_id": "crm_partners",
        },
    ),
    "dr_events": TableRules(
        "event_id",
        [
            "program_id",
            "event_date",
            "event_start_time",
            "event_end_time",
            "iso_market",
            "mw_called",
            "event_type",
        ],
        foreign_keys={"program_id": "crm_programs"},
    ),
}


def check_constraints(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = CRM_RULES
) -> DataFrame:
    """Return the number of violating rows per table, column and rule."""
    results = []
    for table_name, table_rules in rules.items():
        df, key = tables[table_name], table_rules.primary_key
        row_checks = {
            (column, "not_null"): F.count_if(F.isnull(column))
            for column in (key, *table_rules.required)
        }
        for column, allowed in table_rules.allowed_values.items():
            row_checks[column, "allowed_values"] = F.count_if(
                ~F.col(column).isin(*allowed)
            )
        results.append(_count_violations(df, table_name, row_checks))

        is_null_or_duplicate = F.isnull(key) | (F.col("count") > 1)
        invalid_keys = df.groupBy(key).count().filter(is_null_or_duplicate)
        results.append(
            _count_violations(
                invalid_keys, table_name, {(key, "primary_key"): F.sum("count")}
            )
        )

        for column, parent in table_rules.foreign_keys.items():
            parent_keys = tables[parent].select(
                F.col(rules[parent].primary_key).alias(column)
            )
            orphans = (
                df.filter(F.isnotnull(column))
                .groupBy(column)
                .count()
                .join(parent_keys, column, "left_anti")
            )
            results.append(
                _count_violations(
                    orphans, table_name, {(column, "foreign_key"): F.sum("count")}
                )
            )
    return reduce(DataFrame.unionByName, results)


def _count_violations(
    df: DataFrame, table_name: str, counts: Mapping[tuple[str, str], Column]
) -> DataFrame:
    checks = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule_name"),
            null_to_zero(count).alias("violations"),
        )
        for (column, rule), count in counts.items()
    ]
    return df.agg(F.array(*checks).alias("lines")).select(
        F.lit(table_name).alias("table_name"), F.inline("lines")
    )


def _build_check(name: str, observed: Column, passed: Column | None = None) -> Column:
    """Build the result struct for one output check. By default, the check passes when ``observed`` is zero."""
    passed = observed == 0 if passed is None else passed
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.cast("double").alias("observed"),
        null_to_false(passed).alias("passed"),
    )


def _evaluate_checks(df: DataFrame, *checks: Column) -> DataFrame:
    return df.agg(F.array(*checks).alias("lines")).select(F.inline("lines"))


def check_outputs(
    signups: DataFrame,
    reads: DataFrame,
    linked_signups: DataFrame,
    master: DataFrame,
    performance: DataFrame,
    events: DataFrame,
    min_match_rate: float = MIN_MATCH_RATE,
) -> DataFrame:
    """Check eight invariants of a run's outputs, returning the observed value and pass/fail status of each.

    The match rate is computed from ``linked_signups`` because the event ``master`` excludes unmatched sign-ups.
    """
    is_date_type = isinstance(signups.schema["enrollment_date"].dataType, DateType)
    duplicate_count = null_to_zero(F.sum(F.when(F.col("count") > 1, F.col("count"))))
    match_rate = F.try_divide(F.count("customer_id"), F.count("*"))
    has_enough_days = ~F.col("insufficient_baseline_days")
    missing_baselines = F.count_if(has_enough_days & F.isnull("total_cbl_kwh"))
    coverage = events.join(performance.groupBy("event_id").count(), "event_id", "left")
    return reduce(
        DataFrame.unionByName,
        [
            _evaluate_checks(
                signups,
                _build_check(
                    "enrollment_date_type",
                    F.lit(0 if is_date_type else 1),
                    F.lit(is_date_type),
                ),
                _build_check(
                    "status_allowed",
                    F.count_if(
                        ~F.col("enrollment_status").isin(ACTIVE, INACTIVE, OPTED_OUT)
                    ),
                ),
                _build_check(
                    "serials_use_dashes",
                    F.count_if(F.col("device_serial").contains("_")),
                ),
            ),
            _evaluate_checks(
                reads,
                _build_check(
                    "usage_present",
                    F.count_if(~F.col("is_error") & F.isnull("usage_kwh")),
                ),
            ),
            _evaluate_checks(
                master.groupBy("customer_id", "event_id").count(),
                _build_check("master_unique", duplicate_count),
            ),
            _evaluate_checks(
                linked_signups,
                _build_check(
                    "account_match_rate", match_rate, match_rate > min_match_rate
                ),
            ),
            _evaluate_checks(
                performance,
                _build_check(
                    "baseline_present",
                    missing_baselines,
                    (missing_baselines == 0) & F.bool_or(has_enough_days),
                ),
            ),
            _evaluate_checks(
                coverage,
                _build_check(
                    "events_covered", F.count("count"), F.count("count") == F.count("*")
                ),
            ),
        ],
    )
