"""Shared fixtures: a local Spark session and the data stores used across tests."""

import logging
import os
import threading
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import made_up
from touchline.operators import frames
from touchline.session import build_session

MAX_INJECTED_FAILURES = 30


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    checkpoint_dir = str(tmp_path_factory.mktemp("checkpoints"))
    settings = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.stage.maxConsecutiveAttempts": str(2 * MAX_INJECTED_FAILURES),
    }
    # Stop workers from importing the package from the working directory, since cluster workers could not.
    settings["spark.executorEnv.PYTHONSAFEPATH"] = "1"
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample season with about 200 players."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Path to the sample season with about 2,000 players."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Path to a synthetic season with nulls, duplicates, skewed keys and edge-case text."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_dirty_season()
    )


@pytest.fixture
def store_of(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that creates a store from lists of rows keyed by table name."""
    return lambda **tables: made_up.write_tables(
        tmp_path_factory.mktemp("store"), **tables
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force the code paths for tables that are too large to broadcast or to fit in one partition."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)


@pytest.fixture
def losing_executors(spark) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle outputs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_outputs() -> None:
        for _ in range(MAX_INJECTED_FAILURES):
            if not stop_event.wait(0.2):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def reported(caplog) -> pytest.LogCaptureFixture:
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "touchline")
    return caplog
