import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mirrorlog import build_session
from mirrorlog.session import HOT_KEY_ROWS, SMALL_TABLE_BYTES, TASK_ROWS
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # No test runs long enough to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """A session that forces the large-table and skew-handling code paths, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.name, 8)
    session.conf.set(SMALL_TABLE_BYTES.name, 0)
    session.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session with a limit of 100 rows per task."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.name, 8)
    session.conf.set(TASK_ROWS.name, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session", params=["spark", "strained"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """A session parametrized over the small-table and large-table code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, schemas_from=small_dir)
    return str(output_dir)


@pytest.fixture(
    scope="session",
    params=[("spark", "medium_dir"), ("strained", "awkward_dir")],
    ids=["usual", "awkward"],
)
def setting(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """Job arguments `(spark, data_dir)`: the standard dataset, or the edge-case dataset on large-table code paths."""
    return tuple(map(request.getfixturevalue, request.param))
