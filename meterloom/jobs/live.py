"""Streaming jobs. Each resumes from its checkpoint in ``out_dir/<job>`` and returns a snapshot of its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterloom.functions.clock import wall_time_literal
from meterloom.sources.standing import DEFAULT_NUM_SHARDS, create_sharded_table
from meterloom.sources.store import Store
from meterloom.sources.tables import read_table, stream_table, drop_superseded_versions
from meterloom.streaming import running_figures, spike_alerts
from meterloom.streaming.outage_signals import (
    OutageVerdictHandler,
    union_signals_and_readings,
)
from meterloom.streaming.readings import DistinctReadingsHandler, HourlyTotalsHandler
from meterloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_batch_handler,
    run_queries,
    create_upsert_writer,
)
from meterloom.streaming.silence import SilenceAlertHandler
from meterloom.streaming.zero_alerts import ZeroRunAlertHandler


def _stream_readings(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return stream_table(spark, data_dir, "readings", pace.files_per_batch)


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    shards: int = DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Ingest meter files as they land, appending readings and rejected lines and keeping a load record per file.

    If a file is downloaded again, only its latest version is used. ``streamed_readings`` returns the readings
    from those versions.
    """
    store = Store(spark, out_dir).folder("stream_file_ingest")
    lines = stream_table(spark, data_dir, "file_lines", pace.files_per_batch)
    load_records = run_batch_handler(
        store, pace, lines, running_figures.FileLoadHandler(store, shards)
    )
    return drop_superseded_versions(load_records, data_dir).drop("copy")


def stream_node_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    shards: int = DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Upsert one status row per node with its latest reading, counts and running statistics."""
    store = Store(spark, out_dir).folder("stream_node_status")
    status_table = create_sharded_table(
        store, "node_status", running_figures.NODE_STATUS_SCHEMA, "node", shards
    )
    status_updates = running_figures.node_status(
        _stream_readings(spark, data_dir, pace)
    )
    run_queries(
        store,
        pace,
        {
            "node_status": create_upsert_writer(
                store, status_table, "node", status_updates
            )
        },
    )
    return status_table.read()


def stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the live feed, dropping redelivered and resent readings before they are written."""
    store = Store(spark, out_dir).folder("stream_deduplicate")
    return run_batch_handler(
        store,
        pace,
        _stream_readings(spark, data_dir, pace),
        DistinctReadingsHandler(store),
    )


def stream_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain grid-wide hourly totals, accounting for late and corrected readings."""
    store = Store(spark, out_dir).folder("stream_hourly_totals")
    return run_batch_handler(
        store, pace, _stream_readings(spark, data_dir, pace), HourlyTotalsHandler(store)
    )


def stream_silent_nodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert within hours when a node stops reporting, and record when it resumes."""
    store = Store(spark, out_dir).folder("stream_silent_nodes")
    return run_batch_handler(
        store, pace, _stream_readings(spark, data_dir, pace), SilenceAlertHandler(store)
    )


def stream_zero_run_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert as soon as a node's run of consecutive zero readings exceeds the length threshold."""
    store = Store(spark, out_dir).folder("stream_zero_run_alerts")
    return run_batch_handler(
        store, pace, _stream_readings(spark, data_dir, pace), ZeroRunAlertHandler(store)
    )


def stream_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    live_from: datetime | str = "2024-04-01 00:00",
) -> DataFrame:
    """Score readings received at or after ``live_from`` against each node's historical baseline and queue outliers.

    Baselines are persisted and reused across restarts. They are recomputed at startup, and all live readings
    rescored, only if more historical data has landed or ``live_from`` has changed.
    """
    store = Store(spark, out_dir).folder("stream_spike_alerts")
    handler = spike_alerts.SpikeAlertHandler(store)
    screening = handler.prepare(read_table(spark, data_dir, "readings"), live_from)
    live_readings = _stream_readings(spark, data_dir, pace).filter(
        col("received_at") >= wall_time_literal(live_from)
    )
    return run_batch_handler(store, pace, live_readings, handler, screening)


def stream_outage_confirmation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Check the control system's live outage signals against the live meter feed."""
    store = Store(spark, out_dir).folder("stream_outage_confirmation")
    grid_states = stream_table(spark, data_dir, "grid_states", pace.files_per_batch)
    return run_batch_handler(
        store,
        pace,
        union_signals_and_readings(
            grid_states, _stream_readings(spark, data_dir, pace)
        ),
        OutageVerdictHandler(store),
    )
