"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farehouse import get_session
from farehouse.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.support import CLUSTER_LIKE_CONF

# Thousands of short queries benefit only from the C1 JIT compiler, whose default code cache is too small.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log {FAST_JIT_OPTIONS}",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Skip checksum files to halve the number of processes spawned by each small write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    with get_session("farehouse-tests", "local[*]", conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets for all scales."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark session configuration for one test and restore it on teardown."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(set_conf: Callable[[dict[str, str]], None]) -> None:
    set_conf(CLUSTER_LIKE_CONF)
