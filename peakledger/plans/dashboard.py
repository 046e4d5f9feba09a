"""Jobs that filter the stored datasets to a cohort and compute the tables for the five dashboard views."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.operators import (
    cohorts,
    events,
    fleet,
    funnels,
    grid,
    growth,
    incentives,
    performance,
    read_quality,
)
from peakledger.operators.cohorts import Cohort, CohortTables
from peakledger.operators.reshape import count_rows_per_table, combine_single_row_tables
from peakledger.plans.parallel import run_in_parallel
from peakledger.plans.refresh import load_or_build_tables
from peakledger.plans.tables import (
    ALL_DATASETS,
    PERFORMANCE,
    Inputs,
    StoredTables,
    open_tables,
)
from peakledger.sources.files import join_path
from peakledger.sources.scratch import working_space

# Default dashboard filter. Pass Cohort() to include all data.
DEFAULT_COHORT = Cohort(
    markets=("LAKEISO", "RIDGEISO"),
    partners=("Quillheat", "Ombrel Home", "vurnelo"),
    first_day=date(2023, 1, 1),
    last_day=date(2024, 11, 24),
)


class Dashboard:
    """Tables backing the five dashboard views for one cohort. Cleaned data and baselines are read from the store.

    ``narrowed`` holds the seven datasets filtered to the cohort, and :meth:`panel` returns one table of a view.
    """

    def __init__(self, tables: StoredTables, cohort: Cohort):
        unfiltered = CohortTables(
            signups=tables.signups,
            master=tables.event_master,
            reads=tables.reads,
            telemetry=tables.telemetry,
            grid=tables.grid,
            events=tables.events,
            performance=tables.store.read(PERFORMANCE),
        )
        self.store = tables.store
        self.narrowed = filtered = cohorts.propagate_cohort(unfiltered, cohort)
        panel = self.panel
        self.panels: dict[str, Callable[[], DataFrame]] = {
            # Enrollment funnel
            "enrollment_kpis": lambda: growth.enrollment_kpis(filtered.signups),
            "portal_funnel": lambda: funnels.portal_funnel(
                filtered.signups, filtered.performance
            ),
            "funnel_dropoff": lambda: funnels.funnel_dropoff(panel("portal_funnel")),
            # Partners and devices
            "partner_footprint": lambda: growth.partner_footprint(filtered.signups),
            "recent_weekly_enrollment": lambda: growth.count_recent_weekly_enrollments(
                filtered.signups
            ),
            "partner_scorecard": lambda: fleet.partner_scorecard(
                fleet.compute_device_health(
                    filtered.signups, filtered.telemetry, tables.partners
                ),
                growth.partner_trend(panel("recent_weekly_enrollment")),
            ),
            # Event performance
            "event_scorecard": lambda: events.build_event_scorecard(
                filtered.events, filtered.performance
            ),
            "event_mw_long": lambda: events.unpivot_event_mw(filtered.events),
            "peak_event_share": lambda: grid.compute_peak_event_share(
                filtered.events, filtered.grid
            ),
            # Meter data quality
            "read_quality_by_event": lambda: read_quality.summarize_quality_by_event(
                filtered.reads
            ),
            "weakest_zones": lambda: read_quality.weakest_zones(
                filtered.reads, filtered.signups
            ),
            # Settlement
            "settlement_by_partner": lambda: incentives.aggregate_incentives_by_partner(
                filtered.performance, tables.programs, filtered.signups, tables.rules
            ),
            "settlement_totals": lambda: incentives.compute_incentive_totals(
                panel("settlement_by_partner")
            ),
            "negative_reductions": lambda: performance.find_negative_reductions(
                filtered.performance
            ),
        }

    def panel(self, name: str) -> DataFrame:
        """Build the table registered under ``name`` in ``panels``."""
        return self.panels[name]()

    def headlines(self) -> DataFrame:
        """Return the headline KPIs of all five views as a single row."""
        is_declining = F.col("trend") == growth.DECLINING
        return combine_single_row_tables(
            self.panel("enrollment_kpis"),
            self.panel("funnel_dropoff").select("largest_dropoff_stage"),
            self.panel("partner_scorecard").agg(
                F.count_if(is_declining).alias("declining_partners")
            ),
            self.panel("peak_event_share"),
            self.panel("read_quality_by_event").agg(
                F.count_if("needs_followup").alias("followup_events")
            ),
            self.panel("settlement_totals"),
        )


def open_dashboard(
    spark: SparkSession, inputs: Inputs, store_dir: str | None, cohort: Cohort
) -> Dashboard:
    """Load the dashboard from ``store_dir``, which must hold all eleven datasets. If omitted, build them first."""
    return Dashboard(
        load_or_build_tables(spark, inputs, store_dir, ALL_DATASETS), cohort
    )


def filter_cohort(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Filter sign-ups to a cohort by market, zone, partner and enrollment date."""
    return cohorts.filter_cohort(open_tables(spark, inputs, store_dir).signups, cohort)


def filter_options(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Return the selectable zones in the cohort's markets and the overall enrollment date range."""
    tables = open_tables(spark, inputs, store_dir)
    return cohorts.get_filter_options(tables.signups, tables.programs, cohort.markets)


def propagate_cohort(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Write the seven cohort-filtered datasets to ``reports/cohort`` and return their row counts."""
    with working_space(spark):
        dashboard = open_dashboard(spark, inputs, store_dir, cohort)
        return _publish_tables(
            dashboard, "cohort", dashboard.narrowed._asdict(), "dataset"
        )


def dashboard_snapshot(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Return a cohort's headline KPIs from all five views as a single row."""
    return open_dashboard(spark, inputs, store_dir, cohort).headlines()


def publish_dashboard(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Write all panel tables to ``reports/dashboard`` for a charting tool and return their row counts."""
    with working_space(spark):
        dashboard = open_dashboard(spark, inputs, store_dir, cohort)
        return _publish_tables(
            dashboard,
            "dashboard",
            {name: dashboard.panel(name) for name in dashboard.panels},
            "panel",
        )


def _publish_tables(
    dashboard: Dashboard, folder: str, tables: dict[str, DataFrame], label_col: str
) -> DataFrame:
    with dashboard.store.new_run() as run_store:
        write_tasks = [
            partial(run_store.write_report, join_path(folder, name), df)
            for name, df in tables.items()
        ]
        return count_rows_per_table(
            dict(
                zip(tables, run_in_parallel(run_store.spark, write_tasks), strict=True)
            ),
            label_col,
        )
