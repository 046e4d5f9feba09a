"""Tests for dataset store runs: atomic commits, snapshot isolation and cleanup of the shared scratch directory."""

import pytest

from peakledger.plans.parallel import run_in_parallel
from peakledger.sources.files import MissingDataError
from peakledger.sources.scratch import materialize, working_space
from peakledger.sources.store import DatasetStore, ConcurrentModificationError
from tests.support import values


def publish(spark, store_dir, value):
    with DatasetStore(spark, store_dir).new_run() as run:
        for name in ("one", "other"):
            run.write(name, spark.range(value, value + 1, numPartitions=1))


def contents(store):
    return [values(store.read(name)) for name in ("one", "other")]


def test_run_is_visible_to_readers_only_after_commit(spark, tmp_path):
    publish(spark, tmp_path, 1)
    with DatasetStore(spark, tmp_path).new_run() as run:
        run.export_csv("one", run.write("one", spark.range(2, 3)))
        assert contents(run) == [[2], [1]]
        assert contents(DatasetStore(spark, tmp_path)) == [[1], [1]]
        assert not (tmp_path / "exports").exists()
        run.write("other", spark.range(2, 3))
    assert contents(DatasetStore(spark, tmp_path)) == [[2], [2]]
    assert values(
        spark.read.csv(str(tmp_path / "exports" / "one.csv"), header=True)
    ) == ["2"]


def test_reader_snapshot_survives_next_run_and_raises_once_overwritten(spark, tmp_path):
    publish(spark, tmp_path, 1)
    fast_reader = DatasetStore(spark, tmp_path)
    slow_reader = DatasetStore(spark, tmp_path)
    assert fast_reader.has("one") and slow_reader.has("one")
    publish(spark, tmp_path, 2)
    assert contents(fast_reader) == [[1], [1]]
    publish(spark, tmp_path, 3)
    with pytest.raises(ConcurrentModificationError):
        slow_reader.read("one")
    assert sorted(path.name for path in (tmp_path / "one").iterdir()) == ["a", "b"]


def test_last_committed_run_survives_failed_runs_and_truncated_catalog(spark, tmp_path):
    publish(spark, tmp_path, 1)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="stopped"), DatasetStore(
            spark, tmp_path
        ).new_run() as run:
            run.write("one", spark.range(9))
            run.write("new", spark.range(9))
            raise RuntimeError("stopped")
    (tmp_path / "_catalog-0.json").write_text('{"commits": 2, "datas')
    assert contents(DatasetStore(spark, tmp_path)) == [[1], [1]]
    with pytest.raises(MissingDataError):
        DatasetStore(spark, tmp_path).read("new")
    publish(spark, tmp_path, 2)
    assert contents(DatasetStore(spark, tmp_path)) == [[2], [2]]


def test_concurrent_runs_conflict_only_on_same_dataset(spark, tmp_path):
    with DatasetStore(spark, tmp_path).new_run() as run:
        run.write("third", spark.range(1))
        publish(spark, tmp_path, 1)
    assert set(DatasetStore(spark, tmp_path).stamps) == {"one", "other", "third"}

    with pytest.raises(ConcurrentModificationError) as exc_info, DatasetStore(
        spark, tmp_path
    ).new_run() as run:
        run.write("one", spark.range(9))
        publish(spark, tmp_path, 2)
    assert exc_info.value.names == ["one"]
    assert contents(DatasetStore(spark, tmp_path)) == [[2], [2]]


def test_working_space_cleans_up_only_tables_created_by_its_threads(spark, shared_dir):
    with working_space(spark):
        outer_df = materialize(spark.range(3), "outer")
        outer_paths = set(shared_dir.rglob("*"))
        with pytest.raises(RuntimeError, match="stopped"), working_space(spark):
            run_in_parallel(spark, [lambda: materialize(outer_df, "inner")] * 2)
            assert len(list(shared_dir.glob("*/inner-*"))) == 2
            raise RuntimeError("stopped")
        assert set(shared_dir.rglob("*")) == outer_paths
        assert outer_df.count() == 3
    assert not list(shared_dir.iterdir())
