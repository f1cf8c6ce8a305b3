"""Gap analysis for the live feed: duration, likely cause and trend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, lag, lit, when

from meterloom.functions.clock import start_of_day, start_of_month, year_month
from meterloom.functions.numbers import is_true, total
from meterloom.operators.coverage import (
    compute_daily_coverage,
    find_gaps,
    compute_node_coverage,
)
from meterloom.operators.node_days import join_on_node
from meterloom.rules import SHORT_GAP_HOURS
from meterloom.sources.feed import current_readings, node_loads, get_valid_readings


def classify_gaps(readings: DataFrame, node_registry: DataFrame) -> DataFrame:
    """Return one row per gap of consecutive missing hours, with a reason code.

    A gap that starts before the node was commissioned is a 'deployment_gap'. Any other gap is a
    'meter_fault' if it exceeds ``SHORT_GAP_HOURS`` and a 'transmission_error' otherwise.
    """
    reason = (
        when(col("first_missing") < start_of_day("commissioned_on"), "deployment_gap")
        .when(col("hours") > SHORT_GAP_HOURS, "meter_fault")
        .otherwise("transmission_error")
    )
    gaps = find_gaps(get_valid_readings(readings))
    return gaps.join(node_registry, "node", "left").select(
        *gaps.columns, reason.alias("reason")
    )


def compute_monthly_coverage(readings: DataFrame) -> DataFrame:
    """Count expected and missing hours per node and ``month``, including months without readings."""
    return (
        compute_daily_coverage(get_valid_readings(readings))
        .groupBy("node", start_of_month("day").alias("month"))
        .agg(
            F.sum(bit_count("expected")).alias("expected_hours"),
            F.sum(bit_count("missing")).alias("missing_hours"),
        )
    )


def compute_monthly_gap_trend(readings: DataFrame) -> DataFrame:
    """Compute each node's month-over-month change in missing hours, flagging gaps that follow a complete month."""
    prev_missing_hours = lag("missing_hours").over(
        Window.partitionBy("node").orderBy("month")
    )
    return compute_monthly_coverage(readings).select(
        "node",
        year_month("month").alias("year_month"),
        "expected_hours",
        "missing_hours",
        (col("missing_hours") - prev_missing_hours).alias("missing_change"),
        is_true((prev_missing_hours == 0) & (col("missing_hours") > 0)).alias(
            "newly_gapping"
        ),
    )


def find_incomplete_nodes(
    readings: DataFrame, min_complete_pct: float = 95
) -> DataFrame:
    """Return nodes covering less than ``min_complete_pct`` of their expected hours, with their ``completeness``."""
    covered_hours = col("expected_hours") - col("missing_hours")
    return (
        compute_node_coverage(get_valid_readings(readings))
        .filter(100 * covered_hours < min_complete_pct * col("expected_hours"))
        .select(
            "node",
            "expected_hours",
            "missing_hours",
            (covered_hours / col("expected_hours")).alias("completeness"),
        )
    )


def compute_hourly_totals_excluding(
    readings: DataFrame, excluded_nodes: DataFrame
) -> DataFrame:
    """Compute grid totals per clock hour without ``excluded_nodes``, reporting their contribution separately."""
    exclusion_flags = excluded_nodes.select("node", lit(True).alias("excluded"))
    is_excluded = is_true("excluded")
    return (
        join_on_node(node_loads(current_readings(readings)), exclusion_flags, "left")
        .groupBy("hour_start")
        .agg(
            total("kwh", ~is_excluded).alias("total_kwh"),
            count_if(~is_excluded).alias("nodes"),
            total("kwh", is_excluded).alias("excluded_kwh"),
            count_if(is_excluded).alias("excluded_nodes"),
        )
    )
