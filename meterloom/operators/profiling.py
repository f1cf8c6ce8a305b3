"""Column completeness profiling."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from meterloom.functions.numbers import finite, percent, round_half_even


def _count_missing_per_column(dataset_name: str, df: DataFrame) -> DataFrame:
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(
                isnull(finite(name) if dtype in ("float", "double") else name)
            ).alias("missing"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*counts).alias("counts")).select(
        lit(dataset_name).alias("dataset"), inline("counts")
    )


def profile_nulls(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count the missing values in every column, in one pass per table. NaN and infinity count as missing."""
    counts = reduce(
        DataFrame.union,
        (_count_missing_per_column(name, df) for name, df in datasets.items()),
    )
    return counts.withColumn(
        "missing_pct", round_half_even(percent("missing", "row_count"), 1)
    )
