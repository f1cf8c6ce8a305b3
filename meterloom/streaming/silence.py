"""Alerts for nodes that stop reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, hour, lead, lit

from meterloom.functions.clock import day_of, hours, hours_between, year_month
from meterloom.operators.lineage import checkpoint
from meterloom.rules import DUE_HOURS
from meterloom.session import run_concurrently
from meterloom.sources.standing import IncrementalTable
from meterloom.sources.store import Store
from meterloom.streaming.intake import FeedIngestor, filter_on_time_readings

# Partition value for ongoing spans and silences. It sorts after every month.
_OPEN_PARTITION = "open"


def activity_spans(
    readings: DataFrame, existing_spans: DataFrame, max_gap_hours: int
) -> DataFrame:
    """Sessionize new readings into each node's activity spans; ``resumed_at`` is the start of the next span."""
    # A gap within one bucket cannot exceed the threshold, so only its first and last timestamps are needed.
    time_buckets = readings.groupBy(
        "node", day_of("ts"), floor(hour("ts") / max_gap_hours)
    ).agg(F.min("ts").alias("active_since"), F.max("ts").alias("last_seen"))
    span_columns = ["node", "active_since", "last_seen"]
    node_window = Window.partitionBy("node").orderBy("active_since")
    return (
        existing_spans.select(span_columns)
        .union(time_buckets.select(span_columns))
        .withColumns(
            {
                "seen_before": F.max("last_seen").over(
                    node_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "seen_last": F.max("last_seen").over(Window.partitionBy("node")),
            }
        )
        .filter(
            col("seen_before").isNull()
            | (col("active_since") > col("seen_before") + hours(max_gap_hours))
        )
        .select(
            "node",
            "active_since",
            coalesce(lead("seen_before").over(node_window), "seen_last").alias(
                "last_seen"
            ),
            lead("active_since").over(node_window).alias("resumed_at"),
        )
    )


def detect_silences(spans: DataFrame, max_gap_hours: int) -> DataFrame:
    """Return gaps longer than ``max_gap_hours``. Ongoing gaps are measured to the feed's latest event time."""
    gap_end = coalesce("resumed_at", spans.agg(F.max("last_seen")).scalar())
    gaps = spans.select(
        "node",
        "last_seen",
        "resumed_at",
        hours_between("last_seen", gap_end).alias("silent_hours"),
    )
    return gaps.filter(col("silent_hours") > max_gap_hours)


class SilenceAlertHandler:
    """Opens an alert when a node goes silent, closes it when it resumes, and retracts it if late rows fill the gap.

    Readings from other nodes advance event time, so a silence is detected without any row from the silent node.
    Spans closed before a batch's first month cannot change and are not read.
    """

    SPAN_SCHEMA = "node string, active_since timestamp_ntz, last_seen timestamp_ntz, resumed_at timestamp_ntz"
    SCHEMA = "node string, last_seen timestamp_ntz, resumed_at timestamp_ntz, silent_hours double"

    def __init__(self, store: Store, max_gap_hours: int = DUE_HOURS):
        partition_expr = coalesce(year_month("resumed_at"), lit(_OPEN_PARTITION))
        self._spark = store.spark
        self._max_step_hours = max_gap_hours
        self._intake = FeedIngestor(store)
        self._spans = IncrementalTable(
            store, "activity_spans", self.SPAN_SCHEMA, "resumed_in", partition_expr
        )
        self.table = IncrementalTable(
            store, "silence_alerts", self.SCHEMA, "resumed_in", partition_expr
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self._intake.screen(batch, batch_id)
        if not partitions:
            return
        existing_spans = self._spans.read_from(partitions.first_month)
        existing_alerts = self.table.read_from(partitions.first_month)
        spans = checkpoint(
            activity_spans(
                filter_on_time_readings(batch), existing_spans, self._max_step_hours
            )
        )
        run_concurrently(
            self._spark,
            lambda: self._spans.swap(existing_spans, spans),
            lambda: self.table.swap(
                existing_alerts, detect_silences(spans, self._max_step_hours)
            ),
        )
