"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.building import write_tables

# The tests run many short queries, for which the optimizing JIT compiler never pays off.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# On a local disk, Spark's default checkpoint file manager spawns several processes per rename.
_CHECKPOINT_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

_CONCURRENT_CASES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a DST time zone, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": _CHECKPOINT_MANAGER_CLASS,
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def start_cases(request: pytest.FixtureRequest) -> Iterator[Callable[[Callable], dict]]:
    """Run a function in a thread pool for the ``case`` of each selected test in the module.

    A single small Spark job leaves most cores idle. Each test waits on the future for its own case.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params["case"]
        for item in selected_tests
        if "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_CONCURRENT_CASES)

    def submit_cases(run_case: Callable) -> dict[object, Future]:
        return {case: pool.submit(run_case, case) for case in dict.fromkeys(cases)}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
