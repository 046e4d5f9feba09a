"""End-to-end tests for the refresh pipeline, the dashboard and the CLI."""

import csv
import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from peakledger import cli
from peakledger.jobs import JOBS
from peakledger.operators.baseline import BaselineRules
from peakledger.operators.cohorts import Cohort
from peakledger.plans import baselines, dashboard, payments, refresh, stages
from peakledger.plans.tables import (
    ALL_DATASETS,
    MASTER,
    PERFORMANCE,
    READS,
    SIGNUPS,
    TELEMETRY,
)
from peakledger.sources.files import MissingDataError
from peakledger.sources.raw import RawSources
from peakledger.sources.schemas import RAW_SCHEMAS
from peakledger.sources.scratch import materialize
from peakledger.sources.store import DatasetStore, StaleDataError
from tests.support import (
    assert_same_table,
    collect_by_key,
    run_sql_definition,
    sum_plan_metric,
    values,
    write_tables,
)


def stop_while_linking(raw, run):
    run.write(MASTER, materialize(raw.spark.range(5), "half"))
    raise RuntimeError("stopped")


def test_rerun_after_failure_builds_all_datasets_and_both_runs_clean_up_scratch(
    spark, untidy_dir, tmp_path, shared_dir, monkeypatch
):
    store_dir = str(tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(stages, "link_stage", stop_while_linking)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_all_stages(spark, untidy_dir, store_dir)
    assert not list(shared_dir.iterdir())
    for job in (refresh.check_outputs, dashboard.dashboard_snapshot):
        with pytest.raises(MissingDataError) as exc_info:
            job(spark, untidy_dir, store_dir)
    assert exc_info.value.names == list(ALL_DATASETS)

    counts_df = refresh.refresh_all_stages(spark, untidy_dir, store_dir)
    assert not list(shared_dir.iterdir())
    assert_same_table(
        counts_df.toArrow(), run_sql_definition(untidy_dir, "refresh_all_stages")
    )
    assert_same_table(
        DatasetStore(spark, store_dir).read(MASTER).toArrow(),
        run_sql_definition(untidy_dir, MASTER),
    )


def test_link_stage_failure_leaves_previous_run_intact(
    spark, sample_dir, sample_store, untidy_dir, tmp_path, monkeypatch
):
    store_dir = str(shutil.copytree(sample_store, tmp_path / "store"))
    monkeypatch.setattr(stages, "link_stage", stop_while_linking)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_all_stages(spark, untidy_dir, store_dir)
    before = DatasetStore(spark, sample_store)
    after = DatasetStore(spark, store_dir)
    assert after.stamps == before.stamps
    for name in ALL_DATASETS:
        assert_same_table(after.read(name).toArrow(), before.read(name).toArrow())
    assert_same_table(
        refresh.check_outputs(spark, sample_dir, store_dir).toArrow(),
        run_sql_definition(sample_dir, "check_outputs"),
    )


def test_clean_stage_failure_skips_downstream_stages(
    spark, untidy_dir, tmp_path, monkeypatch
):
    stage_calls = []
    monkeypatch.setattr(stages, "clean_stage", lambda *_: 1 / 0)
    for stage in ("link_stage", "baseline_stage"):
        monkeypatch.setattr(stages, stage, lambda *args: stage_calls.append(args))
    with pytest.raises(ZeroDivisionError):
        refresh.refresh_all_stages(spark, untidy_dir, str(tmp_path))
    assert not stage_calls


def test_stale_downstream_dataset_is_rejected(
    spark, sample_dir, sample_store, tmp_path
):
    store_dir = str(shutil.copytree(sample_store, tmp_path / "store"))
    refresh.clean_portal_signups(spark, sample_dir, store_dir)
    for job in (dashboard.dashboard_snapshot, refresh.check_outputs):
        with pytest.raises(StaleDataError) as exc_info:
            job(spark, sample_dir, store_dir)
        assert exc_info.value.names == [MASTER]


def test_custom_baseline_rules_bypass_stored_results(spark, sample_dir, sample_store):
    stored_df = baselines.meter_performance(spark, sample_dir, sample_store)
    assert all(PERFORMANCE in file for file in stored_df.inputFiles())

    rules = BaselineRules(adjustment_cap=0.05)
    factors = values(
        baselines.meter_performance(spark, sample_dir, sample_store, rules),
        "morning_adjustment_factor",
    )
    assert (min(factors), max(factors)) == (0.95, 1.05)
    totals = values(payments.settlement_totals(spark, sample_dir, sample_store, rules))
    assert totals == values(payments.settlement_totals(spark, sample_dir, rules=rules))
    assert totals != values(payments.settlement_totals(spark, sample_dir, sample_store))


def test_event_filter_on_meter_reads_prunes_partitions(spark, sample_store, capsys):
    DatasetStore(spark, sample_store).read(READS).filter(
        F.col("event_id") == 1
    ).explain()
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_id#\w+ = ", capsys.readouterr().out
    )


def test_event_or_date_filter_scans_only_matching_files(
    spark, sample_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    store = DatasetStore(spark, str(tmp_path))
    stages.refresh(RawSources(spark, sample_dir), store, [PERFORMANCE, TELEMETRY])
    for name, column in ((PERFORMANCE, "event_id"), (TELEMETRY, "runtime_date")):
        df = store.read(name)
        filtered_df = df.filter(F.col(column) == df.agg(F.max(column)).first()[0])
        assert (
            0
            < len(filtered_df.collect())
            <= sum_plan_metric(filtered_df, "numOutputRows", "Scan")
            < df.count() / 4
        )


def test_refresh_reports_all_missing_sources_before_writing(spark, tmp_path):
    with pytest.raises(MissingDataError) as exc_info:
        refresh.refresh_all_stages(spark, str(tmp_path), str(tmp_path / "store"))
    assert set(exc_info.value.names) == set(RAW_SCHEMAS) - {
        "grid_payloads",
        "reviewed_notes",
    }
    assert not (tmp_path / "store").exists()


def test_cleaning_requires_grid_cache_even_when_payloads_exist(
    spark, untidy_dir, tmp_path
):
    shutil.copytree(
        untidy_dir, tmp_path / "inputs", ignore=shutil.ignore_patterns("grid_demand.*")
    )
    with pytest.raises(MissingDataError) as exc_info:
        refresh.clean_all_sources(spark, str(tmp_path / "inputs"))
    assert exc_info.value.names == ["grid_demand"]


def test_linking_reports_missing_upstream_datasets(spark, untidy_dir, tmp_path):
    refresh.clean_portal_signups(spark, untidy_dir, str(tmp_path))
    with pytest.raises(MissingDataError) as exc_info:
        refresh.build_event_master(spark, untidy_dir, str(tmp_path))
    assert set(exc_info.value.names) == set(stages.DATASET_DEPENDENCIES[MASTER]) - {
        SIGNUPS
    }


def test_refresh_writes_reports(spark, sample_dir, sample_store):
    store = DatasetStore(spark, sample_store)
    for name in ("link_match_rates", "event_performance"):
        assert_same_table(
            store.read(f"reports/{name}").toArrow(),
            run_sql_definition(sample_dir, name),
        )
    losses_df = store.read("reports/link_losses").select(
        "enrollment_funnel_stage", "signups"
    )
    assert_same_table(
        losses_df.toArrow(),
        run_sql_definition(sample_dir, "funnel_stage_counts").drop_columns(
            "event_rows"
        ),
    )
    seconds_by_stage = collect_by_key(
        store.read("reports/stage_times"), "stage", "seconds"
    )
    assert set(seconds_by_stage) == {"clean", "link", "baseline"}
    assert min(seconds_by_stage.values()) > 0


def test_empty_sources_produce_empty_datasets_and_failed_checks(spark, tmp_path):
    input_dir = write_tables(tmp_path / "inputs", {})
    store_dir = str(tmp_path / "store")
    counts_df = refresh.refresh_all_stages(spark, input_dir, store_dir)
    assert collect_by_key(counts_df, "dataset", "row_count") == dict.fromkeys(
        ALL_DATASETS, 0
    )
    failed_checks = values(
        refresh.check_outputs(spark, input_dir, store_dir).filter(~F.col("passed")),
        "check_name",
    )
    assert sorted(failed_checks) == ["account_match_rate", "baseline_present"]
    assert values(dashboard.dashboard_snapshot(spark, input_dir, store_dir)) == [
        (None, 0, 0, 0, 0, None, 0, 0, 0, 0, 0, 0)
    ]


def test_republishing_replaces_staging_views(
    spark, untidy_dir, sample_dir, sample_store
):
    refresh.publish_staging_tables(spark, untidy_dir)
    refresh.publish_staging_tables(spark, sample_dir, sample_store)
    assert_same_table(
        spark.sql("SELECT * FROM interval_clean").toArrow(),
        run_sql_definition(sample_dir, "clean_meter_reads"),
    )


def test_empty_cohort_retains_market_events(spark, sample_dir, sample_store):
    empty_cohort = Cohort(markets=["LAKEISO"], partners=["nobody"])
    filtered_tables = dashboard.open_dashboard(
        spark, sample_dir, sample_store, empty_cohort
    ).narrowed
    events_df = RawSources(spark, sample_dir).read("dr_events")
    assert filtered_tables.signups.isEmpty()
    assert filtered_tables.performance.isEmpty()
    assert (
        filtered_tables.events.count()
        == events_df.filter(F.col("iso_market") == "LAKEISO").count()
    )


def test_unfiltered_dashboard_matches_full_reports(spark, sample_dir, sample_store):
    counts = collect_by_key(
        dashboard.publish_dashboard(spark, sample_dir, sample_store, Cohort()),
        "panel",
        "row_count",
    )
    assert len(counts) == 14
    assert min(counts.values()) > 0
    for name in (
        "enrollment_kpis",
        "partner_footprint",
        "partner_scorecard",
        "weakest_zones",
    ):
        panel_df = spark.read.parquet(
            DatasetStore(spark, sample_store).location(f"reports/dashboard/{name}")
        )
        assert_same_table(panel_df.toArrow(), run_sql_definition(sample_dir, name))


@pytest.fixture
def run(spark, monkeypatch, sample_dir, sample_store):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda job, *options: cli.main(
        [job, "--inputs", sample_dir, "--store", sample_store, *options]
    )


def test_cli_applies_cohort_filters_and_writes_parquet(spark, run, tmp_path):
    output_path = str(tmp_path / "cohort")
    assert (
        run(
            "filter_cohort",
            "--markets",
            "TIDEISO",
            "--first-day",
            "2024-12-01",
            "--parquet",
            output_path,
        )
        == 0
    )
    output_df = spark.read.parquet(output_path)
    assert set(values(output_df, "iso_market")) == {"TIDEISO"}
    assert min(values(output_df, "enrollment_date")) >= date(2024, 12, 1)


def test_cli_passes_baseline_rules(spark, run, tmp_path):
    output_path = str(tmp_path / "factors")
    assert (
        run("morning_adjustment", "--adjustment-cap", "0.05", "--parquet", output_path)
        == 0
    )
    factors = values(spark.read.parquet(output_path), "adjustment_factor")
    assert (min(factors), max(factors)) == (0.95, 1.05)


def test_cli_sorts_and_exports_csv(run, tmp_path):
    assert (
        run(
            "settlement_by_partner",
            "--order-by",
            "total_incentive_usd:desc",
            "--csv",
            str(tmp_path / "out"),
        )
        == 0
    )
    part_files = sorted((tmp_path / "out").glob("*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]
    amounts = [float(row["total_incentive_usd"]) for row in rows]
    assert len(amounts) > 2
    assert amounts == sorted(amounts, reverse=True)


def test_cli_runs_sql(run, capsys):
    assert (
        run(
            "sql",
            "SELECT count(*) > 0 AS has_reads FROM interval_clean JOIN dr_events USING (event_id)",
        )
        == 0
    )
    assert "|true" in capsys.readouterr().out


def test_cli_reports_missing_datasets(run, tmp_path, capsys):
    assert run("event_usage", "--store", str(tmp_path)) == 1
    assert "clean_meter_reads" in capsys.readouterr().err


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(JOBS)
