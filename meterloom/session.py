"""Helpers for building Spark sessions and running independent actions concurrently."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # For long-running streams: clean up old checkpoints and reuse generated code across micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Narrow rows expand to 10-20 times their Parquet size while a task sorts or groups them.
_PARQUET_BYTES_PER_TASK = 8 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("meterloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with the given SQL settings overridden. The original session is unaffected."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects runtime changes to application-level settings.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def with_bounded_tasks(spark: SparkSession, parquet_bytes: int) -> SparkSession:
    """Return a session for sorts and aggregations that caps task size and scales task count with ``parquet_bytes``.

    Existing settings that already produce smaller tasks are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_limits = {
        "spark.sql.files.maxPartitionBytes": _PARQUET_BYTES_PER_TASK,
        # Rows are at least twice as large in a shuffle as in Parquet.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * _PARQUET_BYTES_PER_TASK,
    }
    size_settings = {
        key: str(min(limit, parse_bytes(spark.conf.get(key))))
        for key, limit in size_limits.items()
    }
    num_partitions = max(
        parquet_bytes // _PARQUET_BYTES_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return with_settings(
        spark, size_settings | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module or package to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after all actions finish.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
