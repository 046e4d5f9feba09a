import os
from pathlib import Path

import pytest

from peakledger.plans.refresh import refresh_all_stages
from peakledger.session import build_session, local_settings
from peakledger.sources.scratch import CHECKPOINT_SETTING
from tests.support import write_tables
from tests.untidy import generate_dirty_tables


@pytest.fixture(scope="session")
def spark():
    """A Spark session in a time zone with daylight saving time, to expose any dependence on the session time zone."""
    session = build_session(
        {
            **local_settings(8),
            "spark.master": "local[*]",
            "spark.sql.session.timeZone": "America/Chicago",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    """An input directory of realistic tables for about a thousand homes."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_store(spark, sample_dir, tmp_path_factory) -> str:
    """The directory of a dataset store built from the sample tables."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    refresh_all_stages(spark, sample_dir, store_dir)
    return store_dir


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    """An input directory of small tables with frequent data quality issues of every kind."""
    return write_tables(
        tmp_path_factory.mktemp("untidy"), generate_dirty_tables(seed=1)
    )


@pytest.fixture
def settings(spark):
    """A function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shared_dir(settings, tmp_path_factory) -> Path:
    """An empty directory set as the session's checkpoint directory for the duration of the test."""
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_SETTING: str(checkpoint_dir),
        }
    )
    return checkpoint_dir
