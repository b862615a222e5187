"""Collect Spark task I/O and memory metrics from an event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded_tasks(spark: SparkSession, log: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log.name, jvm.scala.Option.empty(), jvm.java.net.URI(log.parent.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    task_metrics = []
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, log.read_bytes().splitlines())
    task_metrics += [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
