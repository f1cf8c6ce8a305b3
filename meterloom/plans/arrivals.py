"""Incremental merges of daily arrivals into state tables: current readings and per-node quality metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    struct,
)

from meterloom.functions import hour_sets
from meterloom.functions.clock import day_of, hour_start, whole_hours_between
from meterloom.functions.numbers import is_true, total
from meterloom.operators.joins import union_tables
from meterloom.sources.feed import messages, latest_message_agg, get_valid_readings

CURRENT_SCHEMA = (
    "node string, ts timestamp_ntz, reading_id bigint, kwh double, received_at timestamp_ntz, "
    "first_received_at timestamp_ntz"
)
SEEN_HOURS_SCHEMA = "node string, day date, run_date date, marks int"
RUN_SCHEMA = (
    "run_date date, node string, new_messages bigint, backfilled bigint, new_negatives bigint, "
    "missing_hours bigint, missing_change bigint, alert boolean"
)
NODE_STATE_SCHEMA = (
    "node string, run_date date, messages bigint, negatives bigint, first_hour timestamp_ntz, "
    "last_hour timestamp_ntz, covered_hours bigint, missing_hours bigint"
)
# Each run stores a snapshot of its starting state so that its date can be reprocessed.
RUN_HISTORY_SCHEMA = f"{RUN_SCHEMA}, before struct<{NODE_STATE_SCHEMA}>"
CHECKED_FILES_SCHEMA = "path string, stamp bigint, checked_until date"

_NODE_STATE_COLUMNS = [column.split()[0] for column in NODE_STATE_SCHEMA.split(",")]


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("ts", "node")
        .agg(
            latest_message_agg().alias("newest"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select(
            "node",
            "ts",
            "newest.reading_id",
            "newest.kwh",
            "newest.received_at",
            "first_received_at",
        )
    )


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Return the latest version and earliest arrival time for each node and timestamp in a batch."""
    return _deduplicate_versions(
        get_valid_readings(readings).withColumn("first_received_at", col("received_at"))
    )


def merge_versions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge two sets of versions, keeping the latest. The merge is idempotent and order-independent."""
    return _deduplicate_versions(stored.unionByName(delivered))


def aggregate_arrivals(readings: DataFrame) -> DataFrame:
    """Aggregate messages by node, event date (``day``) and arrival date (``run_date``)."""
    return (
        messages(get_valid_readings(readings), "node", "ts", "kwh", "received_at")
        .groupBy(
            "node", day_of("ts").alias("day"), day_of("received_at").alias("run_date")
        )
        .agg(
            hour_sets.collect_hours("ts").alias("marks"),
            hour_start(F.min("ts")).alias("first_hour"),
            hour_start(F.max("ts")).alias("last_hour"),
            count("*").alias("messages"),
            count_if(col("kwh") < 0).alias("negatives"),
        )
    )


def update_node_state(
    arrivals: DataFrame, seen_hours: DataFrame, node_state: DataFrame
) -> DataFrame:
    """Compute each node's state after every run in ``arrivals``, starting from the state of previous runs.

    Processes any number of runs in one pass. The result has the columns of both ``RUN_HISTORY_SCHEMA``
    and ``NODE_STATE_SCHEMA``, plus an ``is_latest`` flag marking each node's latest row.
    """
    prev_runs_window = (
        Window.partitionBy("node", "day")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_metrics = (
        union_tables(arrivals, seen_hours)
        .withColumn(
            "first_seen",
            hour_sets.hour_set_difference(
                "marks", bit_or("marks").over(prev_runs_window)
            ),
        )
        .filter(col("messages").isNotNull())
        .groupBy("node", "run_date")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("negatives").alias("negatives"),
            total("messages", col("day") < col("run_date")).alias("backfilled"),
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.sum(bit_count("first_seen")).alias("covered_hours"),
        )
        .withColumns(
            {"new_messages": col("messages"), "new_negatives": col("negatives")}
        )
    )
    node_window = Window.partitionBy("node").orderBy("run_date")
    running_aggs = {
        "messages": F.sum,
        "negatives": F.sum,
        "covered_hours": F.sum,
        "first_hour": F.min,
        "last_hour": F.max,
    }
    return (
        union_tables(run_metrics, node_state)
        .withColumns(
            {
                name: agg_func(name).over(node_window)
                for name, agg_func in running_aggs.items()
            }
        )
        .withColumn(
            "missing_hours",
            whole_hours_between("first_hour", "last_hour") + 1 - col("covered_hours"),
        )
        .withColumns(
            {
                "missing_change": col("missing_hours")
                - lag("missing_hours", default=0).over(node_window),
                "before": lag(struct(*_NODE_STATE_COLUMNS)).over(node_window),
                "is_latest": lead("run_date").over(node_window).isNull(),
            }
        )
        .filter(col("new_messages").isNotNull())
        .withColumn("alert", (col("missing_change") > 0) | (col("new_negatives") > 0))
    )


def get_node_state_before(
    node_state: DataFrame, later_runs: DataFrame, run_date: date | None
) -> DataFrame:
    """Return each node's state before ``run_date``.

    Uses the current state if it predates ``run_date``, otherwise the starting snapshot of the node's next run.
    """
    is_earlier = is_true(col("run_date") < lit(run_date))
    current_state = node_state.filter(is_earlier)
    restored_state = (
        later_runs.filter(~is_earlier).select("before.*").filter(is_earlier)
    )
    return current_state.unionByName(
        restored_state.join(current_state, "node", "left_anti")
    )
