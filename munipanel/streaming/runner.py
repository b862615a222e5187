"""Helpers for starting streaming queries with restart-safe writes.

No query uses a watermark: a payment may be booked years late and must still be counted. State
therefore grows with the number of keys. It is stored in tables or in RocksDB on disk, never on
the executor heap.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from munipanel.session import session_settings
from munipanel.sources.batches import BatchedTable
from munipanel.sources.files import Location

# Applied unless already set in the session config.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    checkpoint: shared directory for offsets and state. Reuse it to resume the query.
    files_per_batch: maximum files per source in a micro-batch; the rest go to later batches.
    interval: processing-time trigger interval, such as ``10 minutes``. If unset, the query
        processes all available data and then stops.
    state_partitions: number of state store partitions, fixed on the first run. Defaults to the
        session's shuffle partitions.
    """

    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None


def start(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings, name: str
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing to the subdirectory ``name``."""
    overrides = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_DEFAULTS.items()
    }
    if settings.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", f"{settings.checkpoint}/{name}"
    ).trigger(**trigger)
    # A query copies the session config at startup, so the overrides can be temporary.
    with session_settings(spark, overrides):
        return writer.start()


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings,
    name: str,
    target: BatchedTable | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows and ID.

    An interrupted batch is replayed with the same ID. ``target`` tracks writes by batch ID, so once
    it contains data, a new checkpoint is rejected because its IDs would restart from 0.
    """
    spark = stream_df.sparkSession
    last_offset = Location(spark, f"{settings.checkpoint}/{name}/offsets").last(
        "[0-9]*"
    )
    if target and target.last_batch() >= 0 and not last_offset:
        raise ValueError(
            f"{target.table.path} was not filled from {settings.checkpoint}"
        )
    return start(
        spark,
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        settings,
        name,
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
