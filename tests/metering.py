"""Count the rows read and shuffled by Spark tasks, using the test session's event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def metered(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Log Spark events to a new ``folder``. On exit, the counter holds the ``read`` and ``shuffled`` row counts."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark._jsc.sc()
    totals = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_args = ("events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()))
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *log_args, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield totals
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
