"""Collect Spark task metrics for a block of code from an event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    shuffled_bytes: int = 0
    task_memory_bytes: int = 0


@contextmanager
def measured(spark, log_dir: Path) -> Iterator[ExecutionMetrics]:
    """Yield metrics that are populated when the block exits. `log_dir` must not exist yet."""
    log_dir.mkdir()
    context = spark._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "costs",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "costs").read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.task_memory_bytes = max(
                metrics.task_memory_bytes, task_metrics["Peak Execution Memory"]
            )
