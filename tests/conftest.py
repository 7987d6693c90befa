"""Fixtures for the shared Spark session, test datasets and per-test workspaces."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward
from tests.support import FaultyDisk, large_table_plans, settings
from topicsieve.operators import lookup
from topicsieve.plans.dataset import Run
from topicsieve.session import build_session
from topicsieve.sources import filesystem


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a Spark session with a large, fractional-hour UTC offset to expose time zone bugs."""
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("topicsieve-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def traffic_dir() -> str:
    """Return the path to a dataset with two weeks of typical traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset with ties, boundary values, nulls and unusual names."""
    return awkward.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward.make_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty."""
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["traffic_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the non-empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def disk() -> Iterator[FaultyDisk]:
    """Patch `write_once` so a test can inject a job failure between two writes."""
    faulty_disk = FaultyDisk(filesystem.write_once)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "write_once", faulty_disk.write_once)
        yield faulty_disk


@pytest.fixture
def writes(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written to each table or topic, keyed by directory name."""
    captured_writes = {}
    write_once = filesystem.write_once

    def capture_write(df: DataFrame, path: str, *args) -> None:
        captured_writes[path.split("/")[-2]] = df
        write_once(df, path, *args)

    monkeypatch.setattr(filesystem, "write_once", capture_write)
    return captured_writes


@pytest.fixture
def large_tables(spark) -> Iterator[None]:
    """Run a test with the query plans used for large tables."""
    with large_table_plans(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Parametrize a test over the small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("large_tables")


@pytest.fixture(params=["broadcast", "point reads", "shuffle"])
def every_join(request, spark, monkeypatch) -> Iterator[str]:
    """Parametrize a test over the lookup join strategies.

    AQE partition coalescing is disabled so that small shuffles still run as multiple tasks.
    """
    if request.param != "broadcast":
        request.getfixturevalue("large_tables")
    if request.param == "shuffle":
        monkeypatch.setattr(lookup, "POINT_LOOKUP_KEYS", 0)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield request.param


@pytest.fixture
def run(spark) -> Iterator[Run]:
    """Provide a fresh workspace and stop any active streaming queries on teardown."""
    yield Run(spark, "test")
    for query in spark.streams.active:
        query.stop()
