"""Validate the control system's outage signals against the meter readings that immediately follow them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from meterloom.functions.clock import format_date, hour_start, hours, year_month
from meterloom.functions.numbers import finite, is_true
from meterloom.operators.joins import prefilter_by_keys
from meterloom.operators.lineage import stage
from meterloom.operators.time_joins import count_following
from meterloom.session import run_concurrently
from meterloom.sources.feed import has_node_and_time
from meterloom.sources.standing import BatchLog, IncrementalTable
from meterloom.sources.store import Store
from meterloom.streaming.intake import DayPartitions, is_late

CONFIRM_WITHIN_HOURS = 2

# Partition value for signals in the date-partitioned readings log, so one scan of the batch writes both.
_SIGNALS_TABLE = "signals"


def union_signals_and_readings(
    grid_states: DataFrame, readings: DataFrame
) -> DataFrame:
    """Union the on-time outage signals and meter readings so that one checkpoint covers both feeds."""
    signals = grid_states.filter(~col("energized")).select(
        lit(True).alias("is_signal"),
        col("event_id").alias("id"),
        col("bus").alias("node"),
        col("event_time").alias("ts"),
        lit(False).alias("live"),
        "received_at",
    )
    meter_events = readings.select(
        lit(False),
        "reading_id",
        "node",
        "ts",
        is_true(finite("kwh") != 0),
        "received_at",
    )
    return signals.union(meter_events).filter(has_node_and_time() & ~is_late())


def _filter_near_events(
    df: DataFrame, events: DataFrame, window_hours: int
) -> DataFrame:
    """Prefilter rows to the hourly buckets from an event on the same node through ``window_hours`` after it.

    A negative ``window_hours`` looks back instead. The result may include extra rows.
    """
    event_hours = events.withColumn(
        "step", explode(sequence(lit(0), lit(window_hours)))
    )
    return prefilter_by_keys(
        df,
        event_hours.withColumn("ts", col("ts") + hours("step")),
        "node",
        hour_start("ts"),
    )


def classify_signals(signals: DataFrame, readings: DataFrame) -> DataFrame:
    """Label each distinct signal 'silent' if no readings follow, 'contradicted' if any shows load, else 'confirmed'."""
    nearby_readings = _filter_near_events(readings, signals, CONFIRM_WITHIN_HOURS)
    count_conditions = {"readings": lit(True), "live_readings": col("live")}
    verdict = when(col("readings") == 0, "silent").when(
        col("live_readings") == 0, "confirmed"
    )
    return count_following(
        signals, nearby_readings.distinct(), CONFIRM_WITHIN_HOURS, count_conditions
    ).select(
        col("id").alias("event_id"),
        col("node").alias("bus"),
        col("ts").alias("event_time"),
        *count_conditions,
        verdict.otherwise("contradicted").alias("verdict"),
    )


class OutageVerdictHandler:
    """Classifies each signal on arrival and updates its verdict as subsequent readings arrive."""

    LOG_SCHEMA = "id bigint, node string, ts timestamp_ntz, live boolean"
    SCHEMA = "event_id bigint, bus string, event_time timestamp_ntz, readings bigint, live_readings bigint, verdict string"

    def __init__(self, store: Store):
        self._spark = store.spark
        self._signals = BatchLog(
            store, "outage_signals", self.LOG_SCHEMA, format_date("ts")
        )
        partition_expr = when(col("is_signal"), _SIGNALS_TABLE).otherwise(
            format_date("ts")
        )
        self._metered = BatchLog(
            store, "meter_signs_of_life", self.LOG_SCHEMA, partition_expr
        )
        self.table = IncrementalTable(
            store, "outage_verdicts", self.SCHEMA, "month", year_month("event_time")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        partitions = DayPartitions.of(
            batch, write=partial(self._metered.append, batch_id)
        )
        if not partitions:
            return
        new_signals = self._metered.read_batch(_SIGNALS_TABLE, batch_id)
        # A reading just after midnight may match a signal from the previous day.
        previous_signals = self._signals.read(
            partitions.with_neighbours(-1).labels, before_batch=batch_id
        )
        affected_signals = new_signals.union(
            _filter_near_events(previous_signals, batch, -CONFIRM_WITHIN_HOURS)
        ).distinct()
        signals, _ = run_concurrently(
            self._spark,
            lambda: stage(affected_signals),
            lambda: self._signals.append(batch_id, new_signals),
        )
        readings = self._metered.read(
            DayPartitions.of(signals).with_neighbours(1).labels
        )
        self.table.upsert(classify_signals(signals, readings), ["event_id"])
