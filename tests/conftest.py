"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from minutebars.market import NAMESPACE
from minutebars.session import build_session
from tests import odd_market

# Each Hypothesis example runs a Spark job, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Test jobs are too short to benefit from the JVM's optimizing compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create the shared Spark session.

    Its time zone is neither UTC nor the exchange's, because results must not depend on it.
    """
    session = build_session(
        "minutebars tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def market_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_market_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_market")
    odd_market.write_landed_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["odd_dir", "large_market_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the edge-case dataset and the largest regular dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def default_namespace(spark) -> Iterator[str]:
    """Yield the default namespace for a test to create, and drop it on teardown."""
    yield NAMESPACE
    spark.sql(f"DROP DATABASE IF EXISTS {NAMESPACE} CASCADE")


@pytest.fixture(scope="module")
def job_pool() -> Iterator[ThreadPoolExecutor]:
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def started_checks() -> dict[pytest.Item, Future]:
    return {}


@pytest.fixture
def side_by_side(
    request, job_pool, started_checks
) -> Callable[[Callable[[str], None]], None]:
    """Run ``check(name)`` concurrently for the cases of a test parametrized by job ``name``.

    One small job leaves most cores idle, so the first case submits all selected cases to the pool.
    Each case still passes or fails independently.
    """

    def run_concurrently(check: Callable[[str], None]) -> None:
        for item in request.session.items:
            if item.function is request.function and item not in started_checks:
                started_checks[item] = job_pool.submit(
                    check, item.callspec.params["name"]
                )
        started_checks[request.node].result()

    return run_concurrently
