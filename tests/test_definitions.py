"""Verify that each job with a reference SQL definition produces the same result as that definition."""

import inspect
import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from peakledger.definitions import list_definitions, build_definition_query
from peakledger.jobs import JOBS, REPORT_MODULES
from tests.support import assert_same_table, run_sql_definition

DEFINED_JOBS = [name for name in JOBS if name in list_definitions()]


def submit_selected_jobs(request, run_job):
    """Return futures for the selected tests' jobs. Query planning dominates on small tables, so jobs run concurrently."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def from_store(request, spark, sample_dir, sample_store, tmp_path_factory):
    store_copies_dir = tmp_path_factory.mktemp("stores")

    def run_job(name):
        is_read_only = inspect.getmodule(JOBS[name]) in REPORT_MODULES
        store = (
            sample_store
            if is_read_only
            else str(shutil.copytree(sample_store, store_copies_dir / name))
        )
        return JOBS[name](spark, sample_dir, store).toArrow(), run_sql_definition(
            sample_dir, name
        )

    return submit_selected_jobs(request, run_job)


@pytest.fixture(scope="module")
def from_raw(request, spark, untidy_dir):
    return submit_selected_jobs(
        request,
        lambda name: (
            JOBS[name](spark, untidy_dir).toArrow(),
            run_sql_definition(untidy_dir, name),
        ),
    )


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_with_store_matches_sql_on_sample_data(from_store, name):
    actual, expected = from_store[name].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_without_store_matches_sql_on_dirty_data(from_raw, name):
    assert_same_table(*from_raw[name].result())


@pytest.mark.parametrize(
    "other", [[1.0, 2.000001], [1.0, None], [1.0, 1.0], [1.0], [1, 2]]
)
def test_assert_same_table_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"kwh": [2.0, 1.0]}), pa.table({"kwh": other}))


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_result"):
        build_definition_query("no_such_result")
