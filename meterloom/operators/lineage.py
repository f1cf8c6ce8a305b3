"""Staging and checkpointing to materialize intermediate results so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterloom.sources.folders import ScratchFolder, get_shared_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ScratchFolder | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data staged in this context on exit. Intended for long-running applications."""
    folder = ScratchFolder(get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of at the next garbage collection.

    Peak local disk usage for a chain of staged steps is then that of the largest step, not the sum of all steps.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def _stage_in(scope: ScratchFolder | None, df: DataFrame) -> DataFrame:
    folder = ScratchFolder(scope or get_shared_folder(df.sparkSession))
    df.write.parquet(folder.path)
    if scope is None:
        folder.remove_on_exit()
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table in the shared folder and read it back.

    Downstream steps can prune its columns, and Spark plans joins from its actual size. The table is
    deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is no scope.
    """
    return _stage_in(_scope.get(), df)


def stage_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_df`` and immediately delete its intermediate tables and shuffle files."""
    outer_scope = _scope.get()
    with scratch_scope(spark), releasing_shuffles(spark):
        return _stage_in(outer_scope, build_df())


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder. Cheaper than ``stage`` for a compact result that is read in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
