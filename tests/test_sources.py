"""Tests for reading landed files and databases, and for storing datasets."""

import csv
import os
import shutil
from datetime import UTC, date, datetime
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from peakledger.plans import payments, refresh
from peakledger.sources import scratch
from peakledger.sources.database import CrmDatabase, build_uuid_range_predicates
from peakledger.sources.files import MissingDataError
from peakledger.sources.raw import FILE_SOURCES, RawSources
from peakledger.sources.store import DatasetStore
from peakledger.streaming import streams, upserts
from tests.support import (
    build_arrow_table,
    assert_same_table,
    collect_by_key,
    run_sql_definition,
    raw,
    writer_without_success_marker,
    values,
    write_tables,
)
from tests.untidy import generate_dirty_tables

TABLES = generate_dirty_tables(seed=1)


def write_csv(path, table):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, table.column_names, lineterminator="\n")
        writer.writeheader()
        writer.writerows(table.to_pylist())


def set_file_mtime(path, mtime):
    os.utime(path, (0, mtime.replace(tzinfo=UTC).timestamp()))


def write_response(path, response):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(response["body"] or "null", encoding="utf-8")
    set_file_mtime(path, response["fetched_at"])


@pytest.fixture(scope="module")
def landed_dir(tmp_path_factory):
    """Write the dirty tables to a landing directory as raw CSV and JSON files, and return its path."""
    root_dir = tmp_path_factory.mktemp("landed files")
    for name, source in FILE_SOURCES.items():
        if source.pattern is None:
            write_csv(root_dir / source.path, build_arrow_table(name, TABLES[name]))
    for name, received_at in {
        (row["source_file"], row["received_at"]) for row in TABLES["meter_reads"]
    }:
        table = build_arrow_table(
            "meter_reads",
            (row for row in TABLES["meter_reads"] if row["source_file"] == name),
        )
        write_csv(
            root_dir / "meter_reads" / name,
            table.drop_columns(["source_file", "received_at"]),
        )
        set_file_mtime(root_dir / "meter_reads" / name, received_at)
    (root_dir / "meter_reads" / "cover_letter.csv").write_text(
        "not,meter,data\n1,2,3\n"
    )
    for response in TABLES["device_payloads"]:
        write_response(
            root_dir / "device_payloads" / f"{response['response_id']}.json", response
        )
    for response in TABLES["grid_payloads"]:
        write_response(
            root_dir
            / "grid_payloads"
            / response["iso_market"]
            / f"{response['response_id']}.json",
            response,
        )
    return str(root_dir)


@pytest.mark.parametrize(
    "job",
    [
        refresh.clean_portal_signups,
        refresh.clean_meter_reads,
        refresh.clean_device_telemetry,
        refresh.ingest_grid_demand,
        refresh.build_event_master,
        refresh.cbl_performance,
        refresh.index_meter_history,
        streams.stream_read_completeness,
        upserts.upsert_resubmitted_reads,
    ],
)
def test_landed_files_and_exports_produce_same_result(
    spark, landed_dir, untidy_dir, job
):
    assert_same_table(
        job(spark, landed_dir).toArrow(), run_sql_definition(untidy_dir, job.__name__)
    )


def test_landed_responses_derive_market_and_fetch_time_from_file_metadata(
    spark, landed_dir, untidy_dir
):
    daily_demand = refresh.ingest_grid_payloads(spark, landed_dir).drop("response_id")
    assert_same_table(
        daily_demand.toArrow(),
        run_sql_definition(untidy_dir, "ingest_grid_payloads").drop_columns(
            "response_id"
        ),
    )


def test_source_file_name_preserves_special_characters(spark, tmp_path):
    name = "interval_event_a b+c 100%.csv"
    table = build_arrow_table("meter_reads", [dict(utility_account_id="007")])
    write_csv(
        tmp_path / "meter_reads" / name,
        table.drop_columns(["source_file", "received_at"]),
    )
    reads_df = RawSources(spark, tmp_path).read("meter_reads")
    assert values(reads_df, "utility_account_id", "source_file") == [("007", name)]


def test_csv_with_swapped_columns_is_rejected(spark, tmp_path):
    header = "iso_market,period,region,demand_mwh,avg_temperature_f"
    (tmp_path / "grid_demand.csv").write_text(f"{header}\nA,2024-01-01,,1,2\n")
    with pytest.raises(Exception, match="header"):
        RawSources(spark, tmp_path).read("grid_demand").collect()


def test_raises_when_no_meter_file_matches_pattern(spark, tmp_path):
    (tmp_path / "meter_reads").mkdir()
    (tmp_path / "meter_reads" / "other.csv").write_text("a\n")
    with pytest.raises(MissingDataError, match="meter_reads"):
        refresh.clean_meter_reads(spark, str(tmp_path))


def test_grid_export_can_be_reused_as_cache(spark, untidy_dir, tmp_path):
    stored = refresh.ingest_grid_demand(spark, untidy_dir, str(tmp_path))
    assert_same_table(
        refresh.ingest_grid_demand(spark, str(tmp_path / "exports")).toArrow(),
        stored.toArrow(),
    )


def test_grid_ingest_falls_back_to_responses_without_cache(spark, tmp_path):
    with pytest.raises(MissingDataError, match="grid_demand"):
        refresh.ingest_grid_demand(spark, str(tmp_path))
    body = '{"response": {"data": [{"period": "2024-12-13", "value": "5"}]}}'
    write_response(
        tmp_path / "grid_payloads" / "LAKE ISO" / "1.json",
        dict(body=body, fetched_at=datetime(2025, 1, 1)),
    )
    stored = refresh.ingest_grid_demand(spark, str(tmp_path))
    assert values(stored) == [(date(2024, 12, 13), "LAKE ISO", "LAKE ISO", 5, None)]


def test_empty_responses_do_not_overwrite_stored_grid_demand(
    spark, untidy_dir, tmp_path
):
    store_dir = str(tmp_path / "store")
    row_count = refresh.ingest_grid_demand(spark, untidy_dir, store_dir).count()
    responses = [dict(body='{"response": {"data": []}}'), dict(body=None)]
    input_dir = write_tables(tmp_path / "inputs", {"grid_payloads": responses})
    with pytest.raises(ValueError, match="No response"):
        refresh.ingest_grid_payloads(spark, input_dir, store_dir)
    assert (
        DatasetStore(spark, store_dir).read("ingest_grid_demand").count() == row_count
    )


def test_write_overwrites_all_partitions_even_in_dynamic_mode(
    spark, tmp_path, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    store = DatasetStore(spark, str(tmp_path))
    store.write(
        "numbers",
        spark.range(6).withColumn("part", F.col("id") % 3),
        partition_by=["part"],
    )
    stored = store.write(
        "numbers", spark.range(1).withColumn("part", F.col("id")), partition_by=["part"]
    )
    assert values(stored) == [(0, 0)]


def test_dataset_without_success_marker_is_treated_as_missing(spark, tmp_path):
    store = DatasetStore(spark, str(tmp_path))
    writer_without_success_marker(spark.range(3)).parquet(store.path("half"))
    with pytest.raises(MissingDataError, match="half"):
        store.read("half")


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            scratch.CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    spark.range(3).write.parquet(scratch.new_scratch_path(spark, "numbers"))
    paths_before = set(tmp_path.rglob("*"))
    assert any(path.suffix == ".parquet" for path in paths_before)

    with scratch.scratch_folder(spark, "numbers") as scratch_dir:
        spark.range(3).write.parquet(scratch_dir)
        assert spark.read.parquet(scratch_dir).count() == 3
        assert set(tmp_path.rglob("*")) > paths_before
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.test:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_dir(session)


@pytest.mark.parametrize("count", [2, 3, 16])
def test_uuid_range_predicates_match_each_key_exactly_once(count):
    match_count_sql = " + ".join(
        f"coalesce({predicate}, false)::INT"
        for predicate in build_uuid_range_predicates("id", count)
    )
    keys_sql = "SELECT md5(n::VARCHAR) AS id FROM range(500) AS t(n) UNION ALL VALUES (''), ('8000'), ('Z'), (NULL)"
    assert duckdb.sql(
        f"SELECT DISTINCT {match_count_sql} FROM ({keys_sql})"
    ).fetchall() == [(1,)]


def test_large_crm_tables_use_partitioned_jdbc_reads(spark, tmp_path, monkeypatch):
    options_by_table = {}

    def fake_jdbc(reader, url, table, properties, **partition_options):
        """Simulate a database whose column name casing and integer types differ from the expected schema."""
        if table.endswith("bounds"):
            return spark.sql("SELECT 1, 900")
        options_by_table[table] = partition_options
        df = raw(spark, "crm_customers" if table == "people" else table, [{}])
        return df.select(
            *(df[name].cast("string").alias(name.upper()) for name in df.columns)
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    database = CrmDatabase(
        "jdbc:none", table_names={"crm_customers": "people"}, connections=4
    )
    sources = RawSources(spark, tmp_path, database)
    for name in ("crm_customers", "crm_enrollments", "dr_events"):
        assert sources.read(name).dtypes == raw(spark, name, []).dtypes
    assert options_by_table == {
        "people": {"predicates": build_uuid_range_predicates("customer_id", 4)},
        "crm_enrollments": dict(
            column="enrollment_id", lowerBound=1, upperBound=900, numPartitions=4
        ),
        "dr_events": {},
    }


def test_multi_file_crm_export_is_repartitioned_beyond_file_count(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    header = "enrollment_id,customer_id,program_id,partner_id,enrolled_date,status,capacity_kw,notes\n"
    (tmp_path / "crm_enrollments.csv").mkdir()
    for part in range(2):
        lines = (
            f'{i},C,1,1,2024-01-01,active,2,"one\ntwo"\n' for i in range(part, 200, 2)
        )
        (tmp_path / "crm_enrollments.csv" / f"{part}.csv").write_text(
            header + "".join(lines)
        )
    enrollments = RawSources(spark, tmp_path).read("crm_enrollments")
    assert collect_by_key(enrollments, "enrollment_id", "notes") == dict.fromkeys(
        range(200), "one\ntwo"
    )
    assert len(set(values(enrollments, F.spark_partition_id()))) > 2


def test_crm_export_is_parsed_once_until_it_changes(
    spark, landed_dir, tmp_path, shared_dir, monkeypatch
):
    parsed_row_count = spark.sparkContext.accumulator(0)
    source = FILE_SOURCES["crm_customers"]
    count_row_udf = F.udf(
        lambda: parsed_row_count.add(1) or True, "boolean"
    ).asNondeterministic()
    instrumented_source = source._replace(
        read=lambda reader, path: source.read(reader, path).filter(count_row_udf())
    )
    monkeypatch.setitem(FILE_SOURCES, "crm_customers", instrumented_source)
    input_dir = str(shutil.copytree(landed_dir, tmp_path / "inputs"))
    store_dir = str(tmp_path / "store")

    refresh.clean_all_sources(spark, input_dir, store_dir)
    assert not list(shared_dir.iterdir())
    refresh.clean_crm_customers(spark, input_dir, store_dir)
    statement = payments.settlement_reconciliation(spark, input_dir, store_dir)
    assert statement.count() > 0
    assert parsed_row_count.value == len(TABLES["crm_customers"])

    write_csv(
        tmp_path / "inputs" / "crm_customers.csv",
        build_arrow_table("crm_customers", TABLES["crm_customers"][:7]),
    )
    assert refresh.clean_crm_customers(spark, input_dir, store_dir).count() == 7
    assert parsed_row_count.value == len(TABLES["crm_customers"]) + 7
    payments.match_usage_to_customers(spark, input_dir).collect()
    assert parsed_row_count.value == len(TABLES["crm_customers"]) + 14


def test_each_refresh_rereads_database_exactly_once(spark, tmp_path, monkeypatch):
    queries = []

    def fake_read(database, session, name):
        """Simulate a database that returns one more customer on each query."""
        queries.append(name)
        return raw(session, name, TABLES[name][: len(queries)])

    monkeypatch.setattr(CrmDatabase, "read", fake_read)
    sources = RawSources(spark, tmp_path, CrmDatabase("jdbc:none"))
    assert [
        refresh.clean_crm_customers(spark, sources, str(tmp_path)).count()
        for _ in range(2)
    ] == [1, 2]
