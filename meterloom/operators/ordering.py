"""Row numbering and top-N selection without sorting a whole table or group in one task."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from meterloom.functions.columns import ColumnOrName
from meterloom.operators.lineage import checkpoint

# monotonically_increasing_id stores the row number within each partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def with_global_row_number(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number across the whole table.

    Rows are numbered within each range partition and then offset. Only the partition sizes are collected.
    """
    ordered = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "part": spark_partition_id(),
                "position": monotonically_increasing_id().bitwiseAND(
                    _PARTITION_ROW_MASK
                )
                + 1,
            }
        )
    )
    sizes = dict(ordered.groupBy("part").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    return ordered.withColumn(
        "position", col("position") + lit(offsets)[col("part")]
    ).drop("part")


def top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list[ColumnOrName], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``position``.

    Spark applies the rank limit in each task before the shuffle, so skewed groups stay cheap.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)
