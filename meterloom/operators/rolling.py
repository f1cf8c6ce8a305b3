"""Z-score outlier detection over a trailing time window, at constant cost per row.

Spark's range frame would re-aggregate the whole window for every row, and needs each node in one task.
Instead, the window is split into the rest of its oldest day, the full days in between, and the current day
so far. Moments are aggregated within each day and then merged, so expired values are never subtracted.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from meterloom.functions.clock import day_of, hours
from meterloom.functions.columns import with_pushdown_barrier
from meterloom.functions.numbers import is_true
from meterloom.operators.node_days import NODE_DAY_KEYS, join_on_node_day, with_day
from meterloom.operators.spikes import is_spike
from meterloom.rules import InvalidParameterError


def _moments(value: Column, window: WindowSpec | None = None) -> Column:
    agg_funcs = {
        "n": count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    columns = {name: agg_func(value) for name, agg_func in agg_funcs.items()}
    return struct(
        *(
            (column.over(window) if window else column).alias(name)
            for name, column in columns.items()
        )
    )


def _merge_moments(a: Column, b: Column) -> Column:
    """Merge the moments of two disjoint sets of values; either may be empty or null."""
    n = a["n"] + b["n"]
    weight = try_divide(b["n"], n)
    delta = b["mean"] - a["mean"]
    merged = struct(
        n.alias("n"),
        (a["mean"] + weight * delta).alias("mean"),
        (
            (1 - weight) * (a["variance"] + weight * delta * delta)
            + weight * b["variance"]
        ).alias("variance"),
        least(a["low"], b["low"]).alias("low"),
        greatest(a["high"], b["high"]).alias("high"),
    )
    return when(b["mean"].isNull(), a).when(a["mean"].isNull(), b).otherwise(merged)


def _find_candidate_days(
    series: DataFrame, window_days: int, sigmas: float
) -> DataFrame:
    """Return the node-days that could contain an outlier, with the preceding full days' moments as ``whole_days``.

    The full days make up at least ``min_fraction`` of every trailing window on that day. Regardless of the other
    values, one within ``sqrt(sigmas**2 * min_fraction - 1)`` of their standard deviations from their mean
    cannot be an outlier.
    """
    daily_moments = series.groupBy(*NODE_DAY_KEYS).agg(
        _moments(col("kwh")).alias("own")
    )
    node_window = Window.partitionBy("node").orderBy(unix_date("day"))
    min_fraction = col("whole_days.n") / col("most_values")
    max_deviation = expr(
        "greatest(own.high - whole_days.mean, whole_days.mean - own.low)"
    )
    is_within_bounds = max_deviation * max_deviation < col("whole_days.variance") * (
        sigmas**2 * min_fraction - 1
    )
    return (
        daily_moments.withColumns(
            {
                "earlier": collect_list("own").over(
                    node_window.rangeBetween(1 - window_days, -1)
                ),
                "most_values": F.sum("own.n").over(
                    node_window.rangeBetween(-window_days, 0)
                ),
            }
        )
        .withColumn(
            "whole_days",
            with_pushdown_barrier(
                aggregate(
                    F.slice("earlier", 2, window_days),
                    get("earlier", 0),
                    _merge_moments,
                )
            ),
        )
        .filter(~is_true(is_within_bounds))
        .select("node", "day", "whole_days")
    )


def find_rolling_outliers(
    series: DataFrame, window_days: int, sigmas: float
) -> DataFrame:
    """Return the rows more than ``sigmas`` standard deviations from the mean of their trailing window.

    The window starts ``window_days`` days before the row, inclusive, and excludes the row itself. Its statistics
    are returned as ``history_count``, ``rolling_mean`` and ``rolling_std``. A zero-variance window yields no outlier.
    ``series`` must have one non-null value per node and timestamp.
    """
    if window_days < 2:
        raise InvalidParameterError("The trailing span must be at least two days.")
    # Each candidate day needs its own values and those that drop out of the window during that day.
    required_days = (
        _find_candidate_days(with_day(series), window_days, sigmas)
        .withColumn("expiring", explode(lit([False, True])))
        .selectExpr(
            "node",
            "expiring",
            f"if(expiring, day - {window_days}, day) AS day",
            "whole_days",
        )
    )
    effective_ts = when(col("expiring"), col("ts") + hours(24 * window_days)).otherwise(
        col("ts")
    )
    timeline = join_on_node_day(with_day(series), required_days).withColumns(
        {"moment": effective_ts, "day": day_of(effective_ts)}
    )
    day_window = Window.partitionBy(*NODE_DAY_KEYS)
    preceding_window = day_window.orderBy("moment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = day_window.orderBy(desc("moment"), desc("expiring")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    partial_moments = timeline.withColumns(
        {
            "today": _moments(when(~col("expiring"), col("kwh")), preceding_window),
            "oldest_day": _moments(when(col("expiring"), col("kwh")), remaining_window),
        }
    )
    return (
        partial_moments.filter("NOT expiring")
        .withColumn("edges", _merge_moments(col("today"), col("oldest_day")))
        .withColumn(
            "history",
            with_pushdown_barrier(_merge_moments(col("edges"), col("whole_days"))),
        )
        .filter("history.low < history.high")
        .selectExpr(
            *series.columns,
            "history.n AS history_count",
            "history.mean AS rolling_mean",
            "sqrt(try_divide(history.variance * history.n, history.n - 1)) AS rolling_std",
        )
        .filter(is_spike(sigmas, mean="rolling_mean", std="rolling_std"))
    )
