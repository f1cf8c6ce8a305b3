"""Event log helpers for counting the rows read and shuffled by all Spark jobs that a call triggers."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class IOMetrics(NamedTuple):
    """Counts of rows read from files (including staged tables) and rows written to shuffles."""

    read: int
    shuffled: int


def _capture_events(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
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
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    return [json.loads(line) for line in (log_dir / "events").read_text().splitlines()]


def _find_scan_accumulator_ids(plan: dict, table: str) -> set[int]:
    is_scan = f"/{table}.parquet" in plan["metadata"].get("Location", "")
    accumulator_ids = {
        metric["accumulatorId"]
        for metric in plan["metrics"]
        if is_scan and metric["name"] == "number of output rows"
    }
    return accumulator_ids.union(
        *(_find_scan_accumulator_ids(child, table) for child in plan["children"])
    )


def capture_executed_plans(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[str]:
    """Run an action and return the final physical plan of each query it executes."""
    events = (
        event
        for event in _capture_events(spark, log_dir, action)
        if "physicalPlanDescription" in event
    )
    return list(
        {
            event["executionId"]: event["physicalPlanDescription"] for event in events
        }.values()
    )


def measure_max_task_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run an action and return the maximum input row count of any sort or aggregation task."""
    tasks = (
        event["Task Metrics"]
        for event in _capture_events(spark, log_dir, action)
        if "Task Metrics" in event
    )
    return max(
        task["Input Metrics"]["Records Read"]
        + task["Shuffle Read Metrics"]["Total Records Read"]
        for task in tasks
        if task["Peak Execution Memory"]
    )


def measure_io(
    spark: SparkSession,
    log_dir: Path,
    action: Callable[[], object],
    table: str | None = None,
) -> IOMetrics:
    """Run an action and return its I/O metrics. If ``table`` is set, the read count covers only that input table."""
    events = _capture_events(spark, log_dir, action)
    tasks = [event for event in events if "Task Metrics" in event]
    shuffled = sum(
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in tasks
    )
    if table is None:
        return IOMetrics(
            sum(
                task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks
            ),
            shuffled,
        )
    accumulator_ids = set().union(
        *(
            _find_scan_accumulator_ids(event["sparkPlanInfo"], table)
            for event in events
            if "sparkPlanInfo" in event
        )
    )
    updates = (update for task in tasks for update in task["Task Info"]["Accumulables"])
    return IOMetrics(
        sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        ),
        shuffled,
    )
