"""Feed and node health metrics: timeliness, data quality scores and low-cost daily approximations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from meterloom.functions.clock import day_of, hours, hours_between, seconds_between
from meterloom.functions.numbers import zero_if_null, approx_quantiles
from meterloom.operators.coverage import compute_node_coverage
from meterloom.plans.anomalies import is_implausible, with_limits
from meterloom.rules import DUE_HOURS
from meterloom.sources.feed import messages, get_valid_readings

# 2**14 HyperLogLog buckets give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _is_overdue(due_hours: int) -> Column:
    return col("received_at") > col("ts") + hours(due_hours)


def timeliness(
    readings: DataFrame, node_registry: DataFrame, due_hours: int = DUE_HOURS
) -> DataFrame:
    """Compute late and early message counts and staleness for each reporting or registered node.

    Staleness is measured as of the feed's latest arrival time.
    """
    latest_received_at = readings.agg(F.max("received_at")).scalar()
    node_stats = (
        messages(get_valid_readings(readings), "node", "ts", "received_at")
        .groupBy("node")
        .agg(
            count("*").alias("messages"),
            count_if(_is_overdue(due_hours)).alias("late_messages"),
            count_if(col("received_at") < col("ts")).alias("early_messages"),
            F.max(hours_between("ts", "received_at")).alias("max_delay_hours"),
            F.max("ts").alias("last_ts"),
        )
    )
    status = when(col("messages") == 0, "never_reported").when(
        col("silent_hours") > due_hours, "stale"
    )
    return (
        node_stats.join(node_registry.select("node"), "node", "full")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("messages", "late_messages", "early_messages")
            }
        )
        .withColumn("silent_hours", hours_between("last_ts", latest_received_at))
        .withColumn("status", status.otherwise("current"))
    )


def build_scorecard(readings: DataFrame, node_registry: DataFrame) -> DataFrame:
    """Compute six data quality scores per node, each a ratio from 0 to 1.

    completeness: expected hours delivered. validity: messages with a non-null, non-negative value.
    consistency: distinct timestamps per message. accuracy: values within the node's plausibility limit.
    timeliness: messages that were not overdue. uniqueness: distinct messages per delivered row.
    """
    valid_readings = get_valid_readings(readings)
    deduplicated = valid_readings.groupBy(*valid_readings.columns).agg(
        count("*").alias("copies")
    )
    node_counts = (
        with_limits(deduplicated, node_registry)
        .groupBy("node")
        .agg(
            F.sum("copies").alias("rows"),
            count("*").alias("messages"),
            count("kwh").alias("values"),
            count_if(col("kwh") >= 0).alias("valid"),
            count_if(~is_implausible()).alias("plausible"),
            count_if(~_is_overdue(DUE_HOURS)).alias("timely"),
        )
    )
    return node_counts.join(compute_node_coverage(valid_readings), "node").select(
        "node",
        ((col("expected_hours") - col("missing_hours")) / col("expected_hours")).alias(
            "completeness"
        ),
        (col("valid") / col("messages")).alias("validity"),
        (col("distinct_times") / col("messages")).alias("consistency"),
        try_divide("plausible", "values").alias("accuracy"),
        (col("timely") / col("messages")).alias("timeliness"),
        (col("messages") / col("rows")).alias("uniqueness"),
    )


def active_nodes(readings: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct node counts from one mergeable HyperLogLog sketch per day."""
    daily_sketches = (
        get_valid_readings(readings)
        .groupBy(day_of("ts").alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("node"), _SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", col("age")).alias("day"))
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "active_nodes"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_nodes_7d"),
        )
        .filter(col("row_count").isNotNull())
    )


def compute_delay_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of message delay, in seconds, per arrival date."""
    return (
        messages(readings.filter(col("ts").isNotNull()), "ts", "received_at")
        .select(
            day_of("received_at").alias("day"),
            seconds_between("ts", "received_at").alias("delay"),
        )
        .groupBy("day")
        .agg(
            count("*").alias("messages"),
            *approx_quantiles(
                "delay", {"p50_delay_s": 0.5, "p90_delay_s": 0.9, "p99_delay_s": 0.99}
            ),
            F.max("delay").alias("max_delay_s"),
        )
    )
