"""Temporal joins per node: as-of joins, interval overlap joins and windowed counts.

Joining on node alone would pair all of a high-volume node's rows in one task, so these also partition by day.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    last,
    least,
    lit,
    struct,
    when,
)

from meterloom.functions.clock import day_of, days_spanned, hours
from meterloom.functions.numbers import zero_if_null
from meterloom.operators.joins import join_lookup, union_tables
from meterloom.operators.node_days import NODE_DAY_KEYS, with_day


def join_as_of(series: DataFrame, intervals: DataFrame, value_col: str) -> DataFrame:
    """Add ``value_col`` from the node's latest interval starting at or before each row, or null if it has ended.

    ``intervals`` has ``node``, ``start`` and an inclusive ``end``. Within a node, starts must be
    distinct and ends must be non-decreasing when ordered by start.
    """
    interval_starts = intervals.select(
        "node",
        explode(days_spanned("start", "end")).alias("day"),
        col("start").alias("ts"),
        struct("end", value_col).alias("span"),
    )
    timeline = union_tables(with_day(series), interval_starts)
    is_series_row = col("span").isNull()
    running_window = (
        Window.partitionBy(*NODE_DAY_KEYS)
        .orderBy("ts", is_series_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "latest", last("span", ignorenulls=True).over(running_window)
        )
        .filter(is_series_row)
        .select(
            *series.columns,
            when(col("ts") <= col("latest.end"), col("latest")[value_col]).alias(
                value_col
            )
        )
    )


def join_overlapping(periods: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each period (``first_ts`` to ``last_ts``) to its node's overlapping intervals (``start`` to ``end``).

    Bounds are inclusive, and a null ``end`` means the interval is open-ended. Each pair is returned once.
    """
    node_bounds = periods.groupBy("node").agg(
        F.min("first_ts").alias("earliest"), F.max("last_ts").alias("latest")
    )
    clipped_start = greatest("start", "earliest")
    clipped_end = least("end", "latest")
    interval_days = (
        join_lookup(intervals, node_bounds, "node", spread_by="start")
        .filter(clipped_start <= clipped_end)
        .select(
            *intervals.columns,
            explode(days_spanned(clipped_start, clipped_end)).alias("day")
        )
    )
    overlap_start = greatest("first_ts", "start")
    return (
        periods.withColumn("day", explode(days_spanned("first_ts", "last_ts")))
        .join(interval_days, ["node", "day"])
        .filter(
            (overlap_start <= least("last_ts", "end"))
            & (col("day") == day_of(overlap_start))
        )
        .drop("day")
    )


def count_following(
    events: DataFrame,
    series: DataFrame,
    within_hours: int,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """For each event, count its node's rows that follow its ``ts`` by at most ``within_hours`` hours.

    ``conditions`` maps each output column to the predicate for the rows it counts. Events must be distinct.
    Each count is the difference between running totals at the window boundaries, which avoids a range join.
    """
    duration = hours(within_hours)
    events = events.select(
        struct("*").alias("event"), "node", "ts", day_of("ts").alias("day")
    )
    boundaries = events.withColumn("sign", explode(lit([-1, 1]))).withColumn(
        "ts", when(col("sign") > 0, col("ts") + duration).otherwise(col("ts"))
    )
    counts_by_ts = (
        series.withColumn("day", explode(days_spanned(col("ts") - duration, "ts")))
        .groupBy("node", "day", "ts")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    is_boundary = col("sign").isNotNull()
    running_window = (
        Window.partitionBy(*NODE_DAY_KEYS)
        .orderBy("ts", is_boundary)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_tables(boundaries, counts_by_ts)
        .withColumns(
            {
                name: zero_if_null(F.sum(name).over(running_window))
                for name in conditions
            }
        )
        .filter(is_boundary)
        .groupBy("day", "node", "event")
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in conditions))
        .select("event.*", *conditions)
    )
