"""Z-score spike detection against each node's band (its mean plus or minus a number of standard deviations)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from meterloom.functions.numbers import is_true
from meterloom.operators.joins import join_lookup
from meterloom.operators.node_days import NODE_DAY_KEYS, join_on_node_day
from meterloom.rules import SPIKE_SIGMAS

# Tolerance for floating-point error, relative to the band's absolute mean plus its half-width.
_FLOAT_TOLERANCE = 1e-12


def band_aggregates() -> list[Column]:
    """Return aggregate expressions for ``node_mean`` and ``node_std``, the sample standard deviation.

    ``node_std`` is null when all values are equal, so floating-point noise is never mistaken for variance.
    """
    stddev = when(F.min("kwh") < F.max("kwh"), stddev_samp("kwh"))
    return [avg("kwh").alias("node_mean"), stddev.alias("node_std")]


def compute_node_bands(series: DataFrame) -> DataFrame:
    """Compute ``node_mean`` and ``node_std`` for each node."""
    return series.groupBy("node").agg(*band_aggregates())


def with_bands(series: DataFrame) -> DataFrame:
    """Add each node's ``node_mean`` and ``node_std`` to its rows."""
    return join_lookup(series, compute_node_bands(series), "node")


def daily_moment_aggregates() -> list[Column]:
    """Return the partial aggregates per node and day that ``with_pooled_bands`` combines into a node-level band."""
    agg_funcs = {
        "values": count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    return [agg_func("kwh").alias(name) for name, agg_func in agg_funcs.items()]


def with_pooled_bands(moments: DataFrame, keys: Sequence[str] = ("node",)) -> DataFrame:
    """Add ``node_mean`` and ``node_std`` to rows of ``daily_moment_aggregates`` without rescanning the values."""
    window = Window.partitionBy(*keys)
    total_count = F.sum("values").over(window)
    sum_of_squares = F.sum(expr("values * (variance + pow(mean - node_mean, 2))")).over(
        window
    )
    has_variance = F.min("low").over(window) < F.max("high").over(window)
    return (
        moments.withColumn(
            "node_mean",
            try_divide(F.sum(expr("values * mean")).over(window), total_count),
        )
        .withColumn(
            "node_std",
            when(has_variance, sqrt(try_divide(sum_of_squares, total_count - 1))),
        )
        .drop("values", "mean", "variance")
    )


def compute_daily_bands(series: DataFrame) -> DataFrame:
    """Compute each node's overall ``node_mean`` and ``node_std``, repeated for each of its days."""
    return with_pooled_bands(
        series.groupBy(*NODE_DAY_KEYS).agg(*daily_moment_aggregates())
    ).drop("low", "high")


def with_bands_preserving_partitioning(series: DataFrame) -> DataFrame:
    """Add the same columns as ``with_bands``, preserving the existing partitioning by node and day."""
    return join_on_node_day(series, compute_daily_bands(series))


def z_score() -> Column:
    """Return the z-score of ``kwh`` within its node, or null if the variance is zero."""
    return try_divide(col("kwh") - col("node_mean"), "node_std")


def is_spike(
    sigmas: float = SPIKE_SIGMAS,
    kwh: str = "kwh",
    mean: str = "node_mean",
    std: str = "node_std",
) -> Column:
    """Return whether a value lies outside its band; false for null values or zero variance.

    A value on the boundary counts as inside, regardless of rounding differences from aggregation order.
    """
    threshold = sigmas * col(std)
    return is_true(
        F.abs(col(kwh) - col(mean))
        > threshold + _FLOAT_TOLERANCE * (F.abs(mean) + threshold)
    )
