"""Capture Spark's event log for the duration of a ``with`` block."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def logged_events(spark: SparkSession, parent: Path) -> Iterator[list[dict]]:
    """Yield a list that is filled with the block's events on exit. The log is kept under ``parent``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=parent))
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    events: list[dict] = []
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events", encoding="utf-8") as log_file:
        events += map(json.loads, log_file)


def max_shuffle_rows(events: list[dict]) -> int:
    """Return the maximum number of shuffle records written by any single stage."""
    rows_by_stage: Counter[int] = Counter()
    for event in events:
        if metrics := event.get("Task Metrics"):
            rows_by_stage[event["Stage ID"]] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
    return max(rows_by_stage.values())
