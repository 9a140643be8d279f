import os
from pathlib import Path

import pytest
from freshtable.session import build_session
from freshtable.sources.topics import FolderTopic
from tests.odd_datasets import write_datasets

pytest.register_assert_rewrite("tests.comparison")

# These settings only reduce startup overhead when running many small jobs locally.
FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **FAST_STARTUP_SETTINGS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Far from UTC, with DST starting on 2025-03-09. Results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Use eight cores and allow two attempts per task.
    session = build_session("freshtable tests", "local[8,2]", settings)
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample datasets {name}",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def data_dir():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def warehouse(tmp_path):
    """Return a warehouse path containing URL and glob special characters."""
    return str(tmp_path / "ware house %20[1]")


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic")).create()


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")
