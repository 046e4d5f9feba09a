"""Test helpers for building small inputs and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from peakledger.definitions import build_definition_query
from peakledger.sources.schemas import RAW_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(source_name, rows):
    """Build an Arrow table from row dicts using a raw source's schema. Missing columns are null."""
    fields = (field.split() for field in RAW_SCHEMAS[source_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def raw(spark, source_name, rows):
    """Build a DataFrame from row dicts using a raw source's schema. Missing columns are null."""
    return spark.createDataFrame(
        build_arrow_table(source_name, rows), RAW_SCHEMAS[source_name]
    )


def write_tables(input_dir, tables):
    """Write a Parquet file for every raw source. Sources missing from ``tables`` are written as empty tables."""
    Path(input_dir).mkdir(parents=True, exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            Path(input_dir, f"{name}.parquet"),
        )
    return str(input_dir)


def read(interval_start, kwh, **overrides):
    """Build a raw meter read record, using defaults for unspecified columns."""
    return {
        "utility_account_id": "1000000001",
        "meter_id": "M1",
        "interval_start_local": None if interval_start is None else str(interval_start),
        "usage_kwh": kwh,
        "data_quality_flag": "A",
        "event_id": 1,
        "is_event_window": 0,
        "source_file": "interval_event_1.csv",
        "received_at": datetime(2024, 7, 21),
        **overrides,
    }


def writer_without_success_marker(df):
    """Return a writer that omits the ``_SUCCESS`` marker to simulate an interrupted job."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def values(df, *columns):
    """Collect rows as tuples, or as scalars for a single column, preserving row order."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def collect_by_key(df, key, *columns):
    """Collect a dict mapping the ``key`` column to a scalar, or to a tuple for multiple value columns."""
    return {
        row[0]: row[1] if len(row) == 2 else tuple(row[1:])
        for row in df.select(key, *columns).collect()
    }


def sum_plan_metric(df, metric_name, node_name=""):
    """Sum a metric over physical plan nodes whose name contains ``node_name``. ``df`` must be collected first."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        metric = node.metrics().get(metric_name)
        children = node.children()
        children_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        return children_total + (
            metric.get().value()
            if metric.isDefined() and node_name in node.nodeName()
            else 0
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def query(input_dir, sql):
    """Run SQL in DuckDB over the raw tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(input_dir, name):
    """Run the named SQL definition over the raw tables in ``input_dir``."""
    return query(input_dir, build_definition_query(name))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have equal columns, types and rows, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            if not (
                math.isclose(actual_value, expected_value, rel_tol=1e-12, abs_tol=1e-9)
                if both_floats
                else actual_value == expected_value
            ):
                rows = [
                    table.slice(index, 1).to_pylist()[0] for table in (actual, expected)
                ]
                raise AssertionError(
                    f"{name} differs:\n  got      {rows[0]}\n  expected {rows[1]}"
                )
