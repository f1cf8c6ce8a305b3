"""Helpers for processing a series partitioned by node and ``day`` without reshuffling it.

Windows, hourly or daily aggregations, and joins on these two columns all reuse the partitioning, and a
high-volume node is spread over as many tasks as it has days. Node-level results are computed from one
row per day and joined back.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    sort_array,
    struct,
)

from meterloom.functions.clock import day_of
from meterloom.operators.joins import fits_in_broadcast

NODE_DAY_KEYS = ["day", "node"]


def with_day(series: DataFrame) -> DataFrame:
    """Add a ``day`` column derived from ``ts``, unless it already exists."""
    if "day" in series.columns:
        return series
    # A non-nullable key avoids an inferred null filter, which would prevent shuffle reuse between branches.
    return series.withColumn("day", coalesce(day_of("ts"), expr("DATE '0001-01-01'")))


def partition_by_node_day(series: DataFrame) -> DataFrame:
    """Repartition a series by node and day, in a single shuffle that all downstream branches reuse.

    Spark would otherwise prune different columns per branch and repeat the shuffle. The generator blocks pruning.
    """
    value_cols = [name for name in series.columns if name not in NODE_DAY_KEYS]
    return series.repartition(*NODE_DAY_KEYS).select(
        *NODE_DAY_KEYS, inline(array(struct(*value_cols)))
    )


def partition_by_node(series: DataFrame) -> DataFrame:
    """Repartition a series by node and drop ``day``. Intended for series with few rows per day.

    Each day is sorted and shuffled as one row with an array per column, which compresses far better than separate rows.
    """
    value_cols = [name for name in series.columns if name not in NODE_DAY_KEYS]
    daily_rows = series.groupBy(*NODE_DAY_KEYS).agg(
        sort_array(collect_list(struct(*value_cols))).alias("rows")
    )
    packed = daily_rows.select(
        "node", *(col("rows")[name].alias(name) for name in value_cols)
    )
    return packed.repartition("node").select("node", inline(arrays_zip(*value_cols)))


def join_on_node_day(
    series: DataFrame, daily_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join a lookup with one or two rows per node and day, shuffling only the lookup."""
    return series.join(daily_lookup.hint("merge"), NODE_DAY_KEYS, how)


def join_on_node(
    series: DataFrame, node_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a lookup with one row per node. Broadcast it if it fits; otherwise expand it and join on node and day."""
    if fits_in_broadcast(node_lookup):
        return series.join(broadcast(node_lookup), "node", how)
    return join_on_node_day(
        series, series.select(*NODE_DAY_KEYS).distinct().join(node_lookup, "node"), how
    )
