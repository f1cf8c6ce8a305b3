"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, median, percentile_approx

from meterloom.operators.joins import join_lookup

_ACCURACY = 10_000


def compute_exact_medians(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per group, averaging the middle two for even counts.

    Spark's ``median`` holds every distinct value of a group in one task. To limit memory use, values are
    first clamped to approximate percentiles just below and above the median. This preserves the median
    and reduces a large group's distinct values to under 0.1% of its rows.
    """
    margin = 3 / _ACCURACY
    bounds = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], _ACCURACY)
    group_bounds = df.groupBy(*keys).agg(bounds.alias("ends"))
    clamped = least(greatest(value_col, col("ends")[0]), col("ends")[1])
    joined = join_lookup(df, group_bounds, keys, spread_by=value_col, salt_bits=2)
    return joined.groupBy(*keys).agg(median(clamped).alias("median"))
