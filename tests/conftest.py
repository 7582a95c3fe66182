"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from daybrief.operators import skew
from daybrief.session import build_session
from tests import handmade
from tests.awkward import write_edge_case_tables
from tests.support import write_tables

# Test inputs are tiny, so favor fast JIT compilation over peak performance.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Generate the same examples on every run, regardless of machine load.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "daybrief-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_keys_can_be_hot():
    """Detect hot keys by row share alone, so that small inputs exercise skew handling."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HOT_ROWS", 1)
        yield


def sample_tables(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def handmade_tables(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("handmade")
    return write_tables(
        directory, feed_actions=handmade.FEED, message_actions=handmade.MESSAGES
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
