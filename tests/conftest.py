"""Shared fixtures for the Spark session and sample data."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pricesift.session import build_session
from tests.helpers import collect_dicts


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Far from UTC and with daylight saving, to expose any result that depends on the session's time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("pricesift tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def started_queries():
    with ThreadPoolExecutor(6) as pool:
        yield pool, {}


@pytest.fixture
def result_on(request, spark, started_queries):
    """Return a function that runs the test's ``query`` parameter on a data directory and collects the rows.

    Small queries spend most of their time waiting, so a test's first case submits the queries of all its
    selected cases to run concurrently.
    """
    pool, futures = started_queries

    def run_query(data_dir: str) -> list[dict]:
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                futures[item] = pool.submit(
                    lambda query: collect_dicts(query(spark, data_dir)),
                    item.callspec.params["query"],
                )
        return futures[request.node].result()

    return run_query


@pytest.fixture
def configure(spark):
    """Return a function that overrides session settings for the duration of the test."""
    original_settings = {}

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


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so that small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
