"""Collect a job's input and shuffle metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.scratch import materialize


class JobMetrics(NamedTuple):
    result: DataFrame
    shuffled_bytes: int
    most_rows_in_a_task: int
    rows_read: int


def measure_job(
    spark: SparkSession, log_dir: Path, job: Callable[[], DataFrame]
) -> JobMetrics:
    """Run ``job`` and return its materialized result and metrics, logging events to ``log_dir`` for this run only."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        result = materialize(job())
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as event_log:
        task_metrics = [
            json.loads(line)["Task Metrics"]
            for line in event_log
            if '"Task Metrics"' in line
        ]
    return JobMetrics(
        result,
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ),
        max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
        ),
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
    )
