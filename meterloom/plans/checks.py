"""The four per-node data quality checks: gaps, negative values, spikes and zero runs.

The checks share two passes over the series. The first aggregates it to one row per node and day, which
is sufficient for most days. The second selects the few rows from the remaining days that need row-level checks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr, when

from meterloom.functions.clock import interval_since_hour_start
from meterloom.functions.hour_sets import collect_hours
from meterloom.operators.coverage import expected_hours, with_phase
from meterloom.operators.joins import join_lookup, union_tables
from meterloom.operators.lineage import checkpoint, stage
from meterloom.operators.node_days import NODE_DAY_KEYS
from meterloom.operators.spikes import (
    daily_moment_aggregates,
    is_spike,
    with_pooled_bands,
)
from meterloom.operators.zero_runs import (
    find_zero_runs_across_days,
    zero_day_aggregates,
)
from meterloom.rules import MAX_NORMAL_ZEROS, SPIKE_SIGMAS

# Maps each finding name to its count column, in report order.
FINDING_COUNTS = {
    "missing_timestamps": "missing_hours",
    "negative_values": "negatives",
    "spikes": "spikes",
    "extended_zero_consumption": "zero_runs",
}


@dataclass(frozen=True)
class CheckResults:
    """Per-node counts and status, plus the rows flagged as spikes or negative values."""

    nodes: DataFrame
    spikes: DataFrame
    negatives: DataFrame


def finding_count() -> Column:
    """Count how many of the four checks a node fails."""
    return expr(
        " + ".join(
            f"if({count_col} > 0, 1, 0)" for count_col in FINDING_COUNTS.values()
        )
    )


def _aggregate_node_days(readings: DataFrame, sigmas: float) -> DataFrame:
    """Aggregate readings by node and day, adding each node's spike band and phase (offset within the hour).

    A day is ``uneven`` if its rows differ in phase. On other days, either all or none of the hours count as covered.
    """
    daily_stats = readings.groupBy(*NODE_DAY_KEYS).agg(
        *zero_day_aggregates(),
        *daily_moment_aggregates(),
        expr("count_if(kwh < 0) AS negatives"),
        expr("min(phase) < max(phase) AS uneven"),
        bit_count(collect_hours("ts")).alias("hours"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    node_phase = interval_since_hour_start(
        F.min("first_ts").over(Window.partitionBy("node"))
    )
    is_in_phase = ~col("uneven") & (
        interval_since_hour_start("first_ts") == col("node_phase")
    )
    return with_pooled_bands(
        daily_stats.withColumn("node_phase", node_phase)
    ).withColumns(
        {
            "hours": when(is_in_phase, col("hours")),
            "has_spike": is_spike(sigmas, "low") | is_spike(sigmas, "high"),
        }
    )


def run_checks(
    series: DataFrame,
    order_col: str,
    sigmas: float = SPIKE_SIGMAS,
    max_normal_zeros: int = MAX_NORMAL_ZEROS,
) -> CheckResults:
    """Run all checks on each node. Rows are not deduplicated; ``order_col`` breaks ties between equal timestamps."""
    columns = ["node", order_col, "ts", "kwh"]
    readings = with_phase(series.select(*columns))
    daily_stats = stage(_aggregate_node_days(readings, sigmas))
    flagged_days = daily_stats.filter(
        "has_zero OR has_spike OR uneven OR negatives > 0"
    ).select(
        *NODE_DAY_KEYS,
        "rows",
        "has_zero",
        "uneven",
        "node_phase",
        "node_mean",
        "node_std",
    )
    flagged_rows = checkpoint(
        join_lookup(
            readings, flagged_days, NODE_DAY_KEYS, spread_by=order_col, key_rows="rows"
        )
        .withColumns(
            {
                "is_spike": is_spike(sigmas),
                "fills": expr("uneven AND phase = node_phase"),
            }
        )
        .filter("has_zero OR is_spike OR fills OR kwh < 0")
        .select(*columns, "day", "has_zero", "is_spike", "fills")
    )

    spikes = flagged_rows.filter("is_spike").select(*columns)
    coverage = (
        flagged_rows.filter("fills")
        .groupBy(*NODE_DAY_KEYS)
        .agg(bit_count(collect_hours("ts")).alias("hours"))
    )
    zero_runs = find_zero_runs_across_days(
        flagged_rows.filter("has_zero"),
        daily_stats.filter("NOT has_zero"),
        order_col,
        max_normal_zeros,
        repeats=True,
    )
    node_summary = (
        union_tables(
            daily_stats,
            coverage,
            spikes.select("node", "kwh"),
            zero_runs.select("node", "run_rows"),
        )
        .groupBy("node")
        .agg(
            F.sum("rows").alias("records"),
            (
                expected_hours(F.min("first_ts"), F.max("last_ts")) - F.sum("hours")
            ).alias("missing_hours"),
            F.sum("negatives").alias("negatives"),
            count("kwh").alias("spikes"),
            F.max("kwh").alias("max_spike_kwh"),
            count("run_rows").alias("zero_runs"),
        )
        .withColumn("status", when(finding_count() > 0, "ANOMALY").otherwise("OK"))
    )
    return CheckResults(
        node_summary, spikes, flagged_rows.filter("kwh < 0").select(*columns)
    )
