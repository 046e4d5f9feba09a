"""The three refresh stages. Cleaning writes nine datasets; the link and baseline stages read them and add one each."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from peakledger.functions.dates import week_start
from peakledger.metering import METER_KEYS
from peakledger.operators import audits, crm, linking, performance, reads, telemetry
from peakledger.operators.baseline import HIGH_5_OF_10, BaselineRules
from peakledger.plans.crm_copies import land_crm
from peakledger.plans.parallel import run_in_parallel
from peakledger.plans.tables import (
    ALL_DATASETS,
    CLEAN_DATASETS,
    CUSTOMERS,
    ENROLLMENTS,
    EVENTS,
    GRID,
    MASTER,
    PARTNERS,
    PERFORMANCE,
    PROGRAMS,
    READS,
    SIGNUPS,
    TELEMETRY,
    StoredTables,
    Tables,
)
from peakledger.sources.history import HISTORY_INDEX, update_history_index
from peakledger.sources.raw import RawSources
from peakledger.sources.scratch import materialize
from peakledger.sources.store import DatasetStore, Run

log = logging.getLogger(__name__)

STAGE_BY_DATASET = {
    **dict.fromkeys(CLEAN_DATASETS, "clean"),
    MASTER: "link",
    PERFORMANCE: "baseline",
}
DATASET_DEPENDENCIES = {
    MASTER: (SIGNUPS, CUSTOMERS, ENROLLMENTS, PROGRAMS, EVENTS, TELEMETRY, READS, GRID),
    PERFORMANCE: (READS, EVENTS),
}


class _CleaningStep(NamedTuple):
    """A cleaned dataset's raw source name and the function that writes the dataset."""

    source: str
    run: Callable[[Tables, Run], object]


def _store_grid(tables: Tables, store: Run) -> None:
    store.export_csv("grid_demand", store.write(GRID, tables.grid))


def _store_reads(tables: Tables, store: Run) -> None:
    cleaned_df = reads.clean_reads(tables.raw.read("meter_reads"), by_event=True)
    store.write(READS, cleaned_df, partition_by=["event_id"], dealt=True)


def _store_telemetry(tables: Tables, store: Run) -> None:
    """Parse responses once, then write the flattened telemetry, the device audit and the malformed responses to refetch.

    Files are clustered by week, which keeps a document's daily rows adjacent so their repeated fields compress well.
    """
    responses_df = materialize(tables.responses.drop("body"), "responses")
    telemetry_df = telemetry.flatten_responses(responses_df)
    steps = [
        lambda: store.write_report(
            "unreadable_responses", telemetry.unreadable_responses(responses_df)
        ).count(),
        lambda: store.write(
            TELEMETRY,
            telemetry_df,
            cluster_by=[week_start("runtime_date"), "device_id"],
        ),
        lambda: store.write_report("device_audit", audits.audit_devices(responses_df)),
    ]
    if malformed_count := run_in_parallel(store.spark, steps)[0]:
        log.warning(
            "Skipped %d unreadable responses of the thermostat service", malformed_count
        )


_CLEANING_STEPS = {
    READS: _CleaningStep("meter_reads", _store_reads),
    TELEMETRY: _CleaningStep("device_payloads", _store_telemetry),
    SIGNUPS: _CleaningStep(
        "portal_signups", lambda t, store: store.write(SIGNUPS, t.signups)
    ),
    CUSTOMERS: _CleaningStep(
        "crm_customers",
        lambda t, store: store.write(
            CUSTOMERS, crm.clean_customers(t.raw.read("crm_customers"))
        ),
    ),
    ENROLLMENTS: _CleaningStep(
        "crm_enrollments", lambda t, store: store.write(ENROLLMENTS, t.enrollments)
    ),
    GRID: _CleaningStep("grid_demand", _store_grid),
    PARTNERS: _CleaningStep(
        PARTNERS, lambda t, store: store.write(PARTNERS, t.partners)
    ),
    PROGRAMS: _CleaningStep(
        PROGRAMS, lambda t, store: store.write(PROGRAMS, t.programs)
    ),
    EVENTS: _CleaningStep(EVENTS, lambda t, store: store.write(EVENTS, t.events)),
}


def require_sources(raw: RawSources, datasets: Collection[str]) -> None:
    """Raise an error listing all missing raw sources for the given datasets, before anything is overwritten."""
    required_sources = [
        step.source for name, step in _CLEANING_STEPS.items() if name in datasets
    ]
    if GRID in datasets and raw.has("grid_payloads"):
        required_sources.remove("grid_demand")
    if PERFORMANCE in datasets:
        required_sources.append("meter_history")
    raw.require(required_sources)


def clean_stage(
    raw: RawSources, store: DatasetStore, datasets: Collection[str] = CLEAN_DATASETS
) -> None:
    """Clean and write the given datasets. They are independent, so they are written in parallel."""
    require_sources(raw, datasets)
    steps = [step for name, step in _CLEANING_STEPS.items() if name in datasets]
    with store.new_run() as run:

        def run_cleaning_step(step: _CleaningStep) -> None:
            step.run(Tables(land_crm(raw, run, step.source)), run)

        run_in_parallel(raw.spark, (partial(run_cleaning_step, step) for step in steps))


def link_stage(raw: RawSources, store: DatasetStore) -> None:
    """Write the event master, plus reports on match rates and on unmatched sign-ups per funnel stage."""
    with store.new_run() as run:
        run.require(DATASET_DEPENDENCIES[MASTER])
        tables = StoredTables(raw, run)
        master_df = materialize(tables.signup_master, "signup-master")
        _, match_rates_df, unmatched_counts_df = run_in_parallel(
            raw.spark,
            [
                lambda: run.write(
                    MASTER,
                    linking.event_master(master_df, tables.reads),
                    made_from=DATASET_DEPENDENCIES[MASTER],
                ),
                lambda: run.write_report(
                    "link_match_rates", linking.compute_match_rates(master_df)
                ),
                lambda: run.write_report(
                    "link_losses",
                    linking.count_unmatched_signups(
                        master_df, "enrollment_funnel_stage"
                    ),
                ),
            ],
        )
    log_report("Match rates", match_rates_df)
    log_report("Sign-ups and losses per funnel stage", unmatched_counts_df)


def baseline_stage(
    raw: RawSources, store: DatasetStore, rules: BaselineRules = HIGH_5_OF_10
) -> None:
    """Write per-meter performance with event totals, plus a per-event summary report.

    If the store has a meter history file index, it is updated first.
    """
    with store.new_run() as run:
        run.require(DATASET_DEPENDENCIES[PERFORMANCE])
        if run.has(HISTORY_INDEX):
            update_history_index(raw, run)
        tables = StoredTables(raw, run, rules)
        meters_df = materialize(
            performance.compute_meter_performance(tables.meter_events, rules),
            "meter-performance",
        )
        summary_df = run.write_report(
            "event_performance",
            performance.event_performance(meters_df, tables.events, rules),
        )
        run.write(
            PERFORMANCE,
            performance.with_event_totals(meters_df, summary_df),
            cluster_by=["event_id", *METER_KEYS],
            made_from=DATASET_DEPENDENCIES[PERFORMANCE],
            settings=asdict(rules),
        )
    log_report("Performance per event", summary_df)


def refresh(
    raw: RawSources,
    store: DatasetStore,
    datasets: Collection[str] = ALL_DATASETS,
    rules: BaselineRules = HIGH_5_OF_10,
) -> dict[str, float]:
    """Rebuild the given datasets and their dependencies, and return the elapsed seconds per stage.

    The link and baseline stages depend only on the clean stage, so they run in parallel. No stage starts after a
    failure, and the run is published only if all stages succeed; until then, readers see the previous run. Every
    dataset is rewritten in full, so rerunning after an interruption is idempotent.
    """
    required_datasets = set(datasets).union(
        *(DATASET_DEPENDENCIES.get(name, ()) for name in datasets)
    )
    require_sources(raw, required_datasets)
    with store.new_run() as run:
        clean_timing = _run_timed_stage(
            "clean",
            partial(
                clean_stage, raw, run, required_datasets.intersection(CLEAN_DATASETS)
            ),
        )
        downstream = {
            MASTER: partial(link_stage, raw, run),
            PERFORMANCE: partial(baseline_stage, raw, run, rules),
        }
        steps = [
            partial(_run_timed_stage, STAGE_BY_DATASET[name], stage)
            for name, stage in downstream.items()
            if name in required_datasets
        ]
        return dict([clean_timing, *run_in_parallel(raw.spark, steps)])


def _run_timed_stage(name: str, stage: Callable[[], None]) -> tuple[str, float]:
    start_time = time.monotonic()
    try:
        stage()
    except Exception:
        log.error(
            "Stage %s failed after %.1f s; this run is not published",
            name,
            time.monotonic() - start_time,
        )
        raise
    elapsed_seconds = time.monotonic() - start_time
    log.info("Stage %s finished in %.1f s", name, elapsed_seconds)
    return name, elapsed_seconds


def log_report(title: str, report_df: DataFrame) -> None:
    """Log a stored report, which has one row per step, stage or event."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s:", title)
        for row in report_df.toLocalIterator():
            log.info(
                "  %s",
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
