"""Alerts for nodes that report zero for too long.

When a node's day ends with zeros, the run so far is stored as carry-over state (``zero_tails``), partitioned by
the date of the node's next reading. A batch resumes from the state carried into its first day, so it never
reads earlier days, however long a run or gap has lasted.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    sort_array,
    when,
)

from meterloom.functions.clock import format_date, wall_time_literal, year_month
from meterloom.operators.joins import prefilter_by_keys, union_tables
from meterloom.operators.lineage import stage
from meterloom.operators.node_days import NODE_DAY_KEYS, with_day
from meterloom.operators.zero_runs import find_zero_days, is_zero
from meterloom.rules import MAX_NORMAL_ZEROS
from meterloom.session import run_concurrently
from meterloom.sources.feed import deduplicate_by_node_and_time
from meterloom.sources.standing import IncrementalTable
from meterloom.sources.store import Store
from meterloom.streaming.intake import (
    DayPartitions,
    FeedIngestor,
    filter_on_time_readings,
)

_RUN_COLUMNS = ["node", "first_ts", "alert_ts", "last_ts", "run_rows"]
_RUN_SCHEMA = "node string, first_ts timestamp_ntz, alert_ts timestamp_ntz, last_ts timestamp_ntz, run_rows bigint"

# Partition value for trailing runs with no subsequent reading yet. It sorts after every date.
_OPEN_PARTITION = "open"


def collapse_nonzero_days(readings: DataFrame) -> DataFrame:
    """Keep the deduplicated readings of node-days containing a zero, and one placeholder row per other node-day."""
    zero_day_rows, node_days = find_zero_days(readings, "reading_id")
    return union_tables(
        deduplicate_by_node_and_time(zero_day_rows),
        node_days.filter("NOT has_zero").select("node", "day"),
    )


def _find_daily_zero_segments(
    collapsed_readings: DataFrame, max_normal: int
) -> DataFrame:
    """Find each node-day's segments of consecutive zeros, numbered by the count of preceding nonzero rows.

    Only segment 0 can continue an earlier run. A segment between two nonzero rows is complete, and is
    dropped unless it is longer than ``max_normal``.
    """
    nonzero_count = count_if(~is_zero())
    day_window = Window.partitionBy(*NODE_DAY_KEYS)
    numbered = collapsed_readings.withColumns(
        {
            "piece": nonzero_count.over(day_window.orderBy("ts")),
            "last_piece": nonzero_count.over(day_window),
        }
    )
    numbered = numbered.withColumn(
        "nth",
        count_if(is_zero()).over(
            Window.partitionBy(*NODE_DAY_KEYS, "piece").orderBy("ts")
        ),
    )
    zero_ts = when(is_zero(), col("ts"))
    segments = numbered.groupBy(*NODE_DAY_KEYS, "piece", "last_piece").agg(
        F.min(zero_ts).alias("first_ts"),
        F.max(zero_ts).alias("last_ts"),
        count(zero_ts).alias("run_rows"),
        sort_array(collect_list(when(col("nth") <= max_normal + 1, zero_ts))).alias(
            "first_times"
        ),
    )
    segments = segments.withColumn("complete", expr("piece > 0 AND piece < last_piece"))
    return segments.filter(~col("complete") | (col("run_rows") > max_normal))


def compute_cumulative_runs(
    collapsed_readings: DataFrame, carryover_runs: DataFrame, max_normal: int
) -> DataFrame:
    """Compute each zero run's cumulative state per ``day``, continuing ``carryover_runs`` from earlier days.

    ``next_day`` is the date of the node's next reading, and ``goes_on`` is true if that reading is also zero.
    """
    # Complete runs get their own window partition, so a node's main partition has at most two segments per day.
    segments = union_tables(
        carryover_runs, _find_daily_zero_segments(collapsed_readings, max_normal)
    ).withColumn("own", expr("if(complete, first_ts, NULL)"))
    node_window = Window.partitionBy("node", "own").orderBy("day", "piece")
    segments = segments.withColumns(
        {
            "run": count_if(col("piece") > 0).over(node_window),
            "next_day": when(col("complete"), col("day")).otherwise(
                lead("day").over(node_window)
            ),
            "goes_on": lead("piece").over(node_window).eqNullSafe(0),
        }
    )
    run_window = Window.partitionBy("node", "own", "run").orderBy("day", "piece")
    segments = segments.withColumn("rows_so_far", F.sum("run_rows").over(run_window))
    alert_index = greatest(
        max_normal - col("rows_so_far") + col("run_rows"), lit(-1)
    ).cast("int")
    return segments.select(
        *NODE_DAY_KEYS,
        F.min("first_ts").over(run_window).alias("first_ts"),
        F.max(coalesce("alert_ts", get("first_times", alert_index)))
        .over(run_window)
        .alias("alert_ts"),
        "last_ts",
        col("rows_so_far").alias("run_rows"),
        "next_day",
        "goes_on",
    ).filter("run_rows > 0")


class ZeroRunAlertHandler:
    """Maintains one alert per long zero run, updated as the run grows. A correction may split or retract it."""

    OUTLINE_SCHEMA = (
        "node string, day date, ts timestamp_ntz, reading_id bigint, kwh double"
    )
    TAIL_SCHEMA = f"{_RUN_SCHEMA}, day date, next_day date"
    SCHEMA = f"{_RUN_SCHEMA}, ongoing boolean"

    def __init__(self, store: Store, max_normal: int = MAX_NORMAL_ZEROS):
        self._max_normal = max_normal
        self._intake = FeedIngestor(store)
        self._outline = IncrementalTable(
            store, "zero_outline", self.OUTLINE_SCHEMA, "date", format_date("day")
        )
        partition_expr = coalesce(format_date("next_day"), lit(_OPEN_PARTITION))
        self._tails = IncrementalTable(
            store, "zero_tails", self.TAIL_SCHEMA, "resumed", partition_expr
        )
        self.table = IncrementalTable(
            store, "zero_run_alerts", self.SCHEMA, "month", year_month("last_ts")
        )

    def _extend_outline(
        self, new_readings: DataFrame, partitions: DayPartitions
    ) -> None:
        """Recompute the collapsed readings of node-days containing a zero, and upsert placeholders for the rest."""
        zero_days = union_tables(
            new_readings.filter(is_zero()),
            self._outline.read(partitions.labels).filter(isnotnull("ts")),
        )
        recomputed = stage(
            collapse_nonzero_days(
                prefilter_by_keys(
                    with_day(self._intake.log.read(partitions.labels)),
                    zero_days,
                    *NODE_DAY_KEYS,
                )
            )
        )
        placeholders = (
            new_readings.select(*NODE_DAY_KEYS)
            .distinct()
            .join(recomputed, NODE_DAY_KEYS, "left_anti")
        )
        self._outline.upsert(union_tables(recomputed, placeholders), NODE_DAY_KEYS)

    def _alerts_from(
        self, partitions: DayPartitions, carryover_runs: DataFrame
    ) -> DataFrame:
        """Read the stored alerts that end on or after the earliest partition date or belong to a carry-over run."""
        ends_in_range = col("last_ts") >= wall_time_literal(partitions.first)
        carryover_alerts = self.table.read_touched_by(carryover_runs).join(
            carryover_runs, ["node", "first_ts"], "left_semi"
        )
        return (
            self.table.read_from(partitions.first_month)
            .filter(ends_in_range)
            .unionByName(carryover_alerts.filter(~ends_in_range))
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self._intake.admit(batch, batch_id)
        if not partitions:
            return
        new_readings = with_day(filter_on_time_readings(batch))
        self._extend_outline(new_readings, partitions)

        collapsed_readings = self._outline.read_from(partitions.labels[0])
        trailing_runs = self._tails.read_from(partitions.labels[0])
        nodes_with_zeros = (
            collapsed_readings.filter(isnotnull("ts"))
            .select("node")
            .union(trailing_runs.select("node"))
        )
        affected_nodes = stage(
            prefilter_by_keys(nodes_with_zeros, new_readings, "node").distinct()
        )
        collapsed_readings = prefilter_by_keys(
            collapsed_readings, affected_nodes, "node"
        )
        trailing_runs = stage(prefilter_by_keys(trailing_runs, affected_nodes, "node"))
        carryover_runs = trailing_runs.filter(col("day") < partitions.first)
        runs = stage(
            compute_cumulative_runs(
                collapsed_readings, carryover_runs, self._max_normal
            )
        )

        long_runs = runs.filter(~col("goes_on") & (col("run_rows") > self._max_normal))
        alerts = long_runs.select(*_RUN_COLUMNS, isnull("next_day").alias("ongoing"))
        run_concurrently(
            batch.sparkSession,
            partial(
                self.table.swap,
                prefilter_by_keys(
                    self._alerts_from(partitions, carryover_runs),
                    affected_nodes,
                    "node",
                ),
                alerts,
            ),
            partial(
                self._tails.swap, trailing_runs, runs.filter("NOT next_day <=> day")
            ),
        )
