"""Spark session configuration for the command-line interface."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One build generates more classes than the default cache holds, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of each expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``, overridden by ``settings``.

    All other configuration comes from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("munipanel")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def concurrent_partition_writes(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    """Temporarily let each task write up to ``partitions`` output partitions concurrently.

    By default a task first sorts its rows by partition, spilling those that don't fit in memory.
    A task that exceeds the limit falls back to sorting its remaining rows.
    """
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(partitions + 1)}
    return session_settings(spark, writer_conf)


def single_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each task to one input file. Large files are still split."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return session_settings(
        spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    )
