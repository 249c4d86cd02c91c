"""Collect counts of rows read, shuffled and written from Spark's event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    most_rows_to_a_task: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Log Spark events within the block and yield :class:`ExecutionMetrics`, populated on exit."""
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    log_dir = Path(tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")))
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]
            shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.most_rows_to_a_task = max(
                metrics.most_rows_to_a_task, shuffle_rows_read
            )
