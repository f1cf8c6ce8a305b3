"""Fault injection helpers that simulate executor failure by dropping shuffle outputs mid-job."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event
from typing import Any

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.002
_MAX_RUNS = 20


def _run_with_shuffle_loss(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, bool]:
    """Run an action, dropping all shuffle outputs at most once per job. Return ``(result, any_stage_retried)``."""
    spark_env = spark._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    affected_job_ids, done = set(), Event()

    def inject_shuffle_loss() -> None:
        while not done.wait(_POLL_SECONDS):
            if (
                active_job_ids := status_tracker.getActiveJobsIds()
            ) and affected_job_ids.isdisjoint(active_job_ids):
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            result = action()
        finally:
            done.set()
        future.result()
    stage_ids = {
        stage_id
        for job in filter(None, map(status_tracker.getJobInfo, affected_job_ids))
        for stage_id in job.stageIds
    }
    return result, any(
        stage.currentAttemptId > 0
        for stage in filter(None, map(status_tracker.getStageInfo, stage_ids))
    )


def run_with_shuffle_recovery(spark: SparkSession, action: Callable[[], Any]) -> Any:
    """Return the result of the first run with a stage retry, rerunning if shuffle loss came too late to cause one."""
    for _ in range(_MAX_RUNS):
        result, recovered = _run_with_shuffle_loss(spark, action)
        if recovered:
            return result
    raise AssertionError("No stage had to run again.")
