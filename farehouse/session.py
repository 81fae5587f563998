"""Spark session creation and configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings required for correct results and for handling data skew.
_REQUIRED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Streaming state is never evicted here, so clusters store it off-heap in RocksDB.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _local_defaults(num_cores: int) -> dict[str, str]:
    """Return defaults for local mode, where there are few cores and files are cheap to list and open."""
    return {
        "spark.sql.shuffle.partitions": str(num_cores),
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required runtime settings to an existing session."""
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def settings_changed(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark runtime settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_session(
    app_name: str = "farehouse",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured UTC session. Values from ``settings`` or ``spark-submit`` override the defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    explicit_conf = sc.getConf()
    defaults = (
        _local_defaults(sc.defaultParallelism) if is_local(spark) else CLUSTER_DEFAULTS
    )
    for key, value in defaults.items():
        if not explicit_conf.contains(key):
            spark.conf.set(key, value)
    return configure(spark)
