"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Streaming state grows with the data, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The JVM won't JIT-compile larger methods, which casting all wire fields at once can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Compression costs more than it saves for a cached micro-batch that is only read twice.
UNCOMPRESSED_CACHE = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

MIN_CLUSTER_PARTITIONS = 200

# AQE coalesces shuffle partitions to fit the data but never splits those of an aggregation, so on
# a cluster, batch shuffles start with this multiple of the state store partition count.
BATCH_PARTITIONS_FACTOR = 25

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the library defaults for settings not explicitly configured on the session."""
    # A stateful stream's partition count can't be changed later, so size it to the hardware.
    cores = spark.sparkContext.defaultParallelism
    partitions = cores if is_local(spark) else max(cores, MIN_CLUSTER_PARTITIONS)
    defaults = RUNTIME_SETTINGS | {"spark.sql.shuffle.partitions": str(partitions)}
    if not is_local(spark):
        initial_count = partitions * BATCH_PARTITIONS_FACTOR
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            initial_count
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tradeloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_missing_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
