"""Shared fixtures for the Spark session and the input table directories."""

from __future__ import annotations

import os

import pytest

from solvelake.session import build_session
from tests import awkward_tables
from tests.support import write_tables

# Some tests read task metrics from the event log. Exclude the large query plan events from it.
SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui.SparkListenerSQL"
EXCLUDED_SQL_EVENTS = ("ExecutionStart", "AdaptiveExecutionUpdate")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="inputs for the whole-query tests: awkward, awkward-SEED, empty or a folder under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", "awkward").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"{SQL_EVENT_PREFIX}{name}" for name in EXCLUDED_SQL_EVENTS
        ),
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Fail on implicit cross joins.
        "spark.sql.crossJoin.enabled": "false",
        # Some tests lose shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={tmp_dir}/derby.log",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Start Spark outside the repository so that tasks cannot import the package, as on a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_dir)
        session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins so that small data is shuffled like large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the directory containing the sample tables at all three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(request, tmp_path_factory) -> str:
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(request.param)
    if request.param.startswith("awkward-"):
        tables = awkward_tables.generate_tables(
            seed=int(request.param.removeprefix("awkward-"))
        )
        return write_tables(tmp_path_factory.mktemp("awkward"), tables)
    return f"{request.getfixturevalue('samples')}/{request.param}"
