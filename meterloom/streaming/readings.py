"""Micro-batch handlers that maintain deduplicated readings and grid-wide hourly totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, isnull, lit, min_by

from meterloom.functions.clock import format_date, hour_start, hourly, year_month
from meterloom.functions.numbers import zero_if_null
from meterloom.operators.joins import prefilter_by_keys, union_tables
from meterloom.sources.feed import latest_message_agg
from meterloom.sources.standing import BatchLog, IncrementalTable
from meterloom.sources.store import Store
from meterloom.streaming.intake import FeedIngestor, filter_on_time_readings

_TOTAL_COLUMNS = ("total_kwh", "readings", "nodes")

# Values above this magnitude cause floating-point precision loss in a total, which subtracting them does not undo.
_EXTREME_KWH_THRESHOLD = 1e6


class DistinctReadingsHandler:
    """Appends readings deduplicated across batches by node, timestamp and value, regardless of reading ID."""

    SCHEMA = "node string, ts timestamp_ntz, kwh double, reading_id bigint, received_at timestamp_ntz"

    def __init__(self, store: Store):
        self._intake = FeedIngestor(store)
        self.table = BatchLog(
            store, "distinct_readings", self.SCHEMA, format_date("ts")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self._intake.screen(batch, batch_id)
        if not partitions:
            return
        new_readings = filter_on_time_readings(batch)
        existing_readings = prefilter_by_keys(
            self.table.read(partitions.labels, before_batch=batch_id),
            new_readings,
            "node",
            "ts",
        )
        rows_to_append = (
            union_tables(
                existing_readings.withColumn("is_new", lit(False)),
                new_readings.withColumn("is_new", lit(True)),
            )
            .groupBy("node", "ts", "kwh")
            .agg(
                F.min("reading_id").alias("reading_id"),
                min_by("received_at", "reading_id").alias("received_at"),
                bool_and("is_new").alias("is_new"),
            )
            .filter("is_new")
        )
        self.table.append(batch_id, rows_to_append)


def compute_hourly_deltas(
    existing_readings: DataFrame, new_readings: DataFrame
) -> DataFrame:
    """Compute the change that new readings make to each hour's totals.

    ``existing_readings`` must include all previously seen rows for the same nodes and hours.
    """
    by_timestamp = union_tables(
        existing_readings.withColumn("is_known", lit(True)), new_readings
    ).groupBy("ts", "node")
    by_timestamp = by_timestamp.agg(
        latest_message_agg().alias("now"),
        latest_message_agg(col("is_known")).alias("before"),
    )
    node_deltas = by_timestamp.groupBy(hourly("ts").alias("hour_start"), "node").agg(
        F.sum(zero_if_null("now.kwh") - zero_if_null("before.kwh")).alias("total_kwh"),
        count_if(isnull("before")).alias("readings"),
        (count("before") == 0).cast("int").alias("nodes"),
    )
    return node_deltas.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


class HourlyTotalsHandler:
    """Applies each batch's deltas to the hourly totals, so a correction replaces the previous value.

    Hours in which an extreme value, such as a meter error code, may have been replaced are fully recomputed.
    """

    SCHEMA = "hour_start timestamp_ntz, total_kwh double, readings bigint, nodes bigint, batch bigint"

    def __init__(self, store: Store):
        self._intake = FeedIngestor(store)
        self.table = IncrementalTable(
            store, "hourly_totals", self.SCHEMA, "month", year_month("hour_start")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self._intake.admit(batch, batch_id)
        if not partitions:
            return
        new_readings = filter_on_time_readings(batch)
        existing_readings = prefilter_by_keys(
            self._intake.log.read(partitions.labels, before_batch=batch_id),
            new_readings,
            "node",
            hour_start("ts"),
        )
        self.table.accumulate(
            batch_id,
            compute_hourly_deltas(existing_readings, new_readings),
            ["hour_start"],
            dict.fromkeys(_TOTAL_COLUMNS, F.sum),
        )
        extreme_readings = existing_readings.filter(
            ~col("kwh").between(-_EXTREME_KWH_THRESHOLD, _EXTREME_KWH_THRESHOLD)
        )
        if not extreme_readings.isEmpty():
            affected_readings = prefilter_by_keys(
                self._intake.log.read(partitions.labels),
                extreme_readings,
                hour_start("ts"),
            )
            recomputed_totals = compute_hourly_deltas(
                affected_readings.limit(0), affected_readings
            )
            self.table.upsert(
                recomputed_totals.withColumn("batch", lit(batch_id).cast("bigint")),
                ["hour_start"],
            )
