"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from brewline.operators.joins import BROADCAST_LIMIT_SETTING
from brewline.plans.serving import scratch_table_name
from tests.awkward import generate_edge_case_tables
from tests.support import overridden, write_dataset


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with DST, since results must not depend on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the medium dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark: SparkSession) -> str:
    """Return an unused serving table name."""
    return scratch_table_name(spark)


@pytest.fixture
def many_files(spark: SparkSession) -> Iterator[int]:
    """Yield a file count well above the core count, with the session configured to plan one task per file."""
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        yield 4 * spark.sparkContext.defaultParallelism


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins, as if every join input exceeded the threshold."""
    with overridden(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
