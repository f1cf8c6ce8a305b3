"""Start streaming queries, checkpointed in their output directory, and await their termination."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterloom.operators.lineage import scratch_scope
from meterloom.sources.standing import BatchLog, IncrementalTable
from meterloom.sources.store import Store

_POLL_SECONDS = 0.1


class BatchHandler(Protocol):
    """Merges each micro-batch into a table. Implementations must be idempotent when a batch is replayed."""

    table: IncrementalTable | BatchLog

    def __call__(self, batch: DataFrame, batch_id: int) -> None: ...


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming job.

    Without ``every``, the job processes all available input and returns; the next run resumes from the checkpoint.
    With an interval such as "5 minutes", it runs until stopped.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_queries(
    store: Store, trigger_config: TriggerConfig, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run the named queries concurrently until all terminate. If one fails, stop the others."""
    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for query_name, writer in writers.items():
            checkpoint_dir = store.root / "checkpoints" / query_name
            active_queries.append(
                writer.option("checkpointLocation", checkpoint_dir.path)
                .trigger(**trigger_kwargs)
                .start()
            )
        while active_queries:
            # Poll in Python, as blocking in the JVM is not interruptible. Awaiting a failed query raises its error.
            time.sleep(_POLL_SECONDS)
            for query in [query for query in active_queries if not query.isActive]:
                active_queries.remove(query)
                query.awaitTermination()
    finally:
        for query in active_queries:
            query.stop()


def _for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            handler(batch, batch_id)

    return stream.writeStream.foreachBatch(handle_with_cleanup)


def run_batch_handler(
    store: Store,
    trigger_config: TriggerConfig,
    stream: DataFrame,
    handler: BatchHandler,
    query_name: str = "batches",
) -> DataFrame:
    """Run a handler on each micro-batch, then return its table. Each ``query_name`` has its own checkpoint."""
    run_queries(store, trigger_config, {query_name: _for_each_batch(stream, handler)})
    return handler.table.read().drop("batch")


def create_upsert_writer(
    store: Store, table: IncrementalTable, key: str, aggregates: DataFrame
) -> DataStreamWriter:
    """Create a writer that upserts a streaming aggregation into a table by ``key``."""

    def upsert(updates: DataFrame, _batch_id: int) -> None:
        # Materialize first so the stateful plan runs only once, however often the upsert reads its rows.
        table.upsert(store.write(f"checkpoints/changed_by_{key}", updates), [key])

    return _for_each_batch(aggregates, upsert).outputMode("update")
