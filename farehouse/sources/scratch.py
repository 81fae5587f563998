"""Shared scratch storage that survives executor loss."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farehouse.session import is_local, settings_changed
from farehouse.sources import filesystem

_PACKAGE_DIR = Path(__file__).parents[1]
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_scratch_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    If neither is set, a local session gets a temporary directory. A cluster must configure a shared one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farehouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is safe to delete once the application ends."""
    return f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame backed by those files.

    Unlike a checkpoint, this supports column pruning and gives the planner accurate size statistics.
    Upstream shuffle files are released, since they are no longer needed.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with shuffles_released(spark):
        rows.write.parquet(path, compression="zstd")
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        filesystem.delete(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in the block finishes, instead of waiting for garbage collection."""
    with settings_changed(spark, _SHUFFLE_CLEANUP_CONF):
        yield


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so tasks can import it where it is not installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    filesystem.write_note(spark, path, buffer.getvalue())
    sc.addPyFile(filesystem.qualify_path(spark, path))
    _contexts_with_package.add(sc)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
