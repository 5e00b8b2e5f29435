"""Shared fixtures. Set TEST_DATA_DIR to the directory containing the sample surveys sf0.001, sf0.01 and sf0.1."""

import os
import time
from pathlib import Path

import pytest

from tests.awkward_survey import write_edge_case_survey
from tests.tiny_survey import build_tiny_survey
from waveloom import build_session
from waveloom.operators import relational
from waveloom.sources import small_tables


def _get_test_data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, which finish too quickly to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample survey large enough for statistical tests."""
    return os.path.join(_get_test_data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def survey_dir(tmp_path_factory) -> str:
    """Return the path to the TEST_SURVEY sample if set, otherwise to the smallest sample with edge cases added."""
    data_dir = _get_test_data_dir()
    if survey_name := os.environ.get("TEST_SURVEY"):
        return os.path.join(data_dir, survey_name)
    return write_edge_case_survey(
        os.path.join(data_dir, "sf0.001"), tmp_path_factory.mktemp("survey")
    )


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(monkeypatch, set_conf):
    """Simulate large inputs by making every table fail the broadcast size check."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(relational, "LARGEST_GROUPS", 2)
    monkeypatch.setattr(relational, "SMALLEST_SALTED_GROUP", 1)
    for module in (relational, small_tables):
        monkeypatch.setattr(module, "is_small", lambda *_: False)


@pytest.fixture(scope="session")
def tiny(spark):
    """Return a small handwritten survey that passes every assertion."""
    return build_tiny_survey(spark)


@pytest.fixture
def shuffle_bytes_left(spark):
    """Return a function that reports the bytes still on disk in shuffle files created during the test."""
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in spark._jsc.env().blockManager().diskBlockManager().localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    def get_remaining_bytes() -> int:
        # Spark deletes shuffle files asynchronously.
        time.sleep(1)
        return sum(file.stat().st_size for file in list_shuffle_files() - initial_files)

    initial_files = list_shuffle_files()
    return get_remaining_bytes
