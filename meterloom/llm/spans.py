"""Text spans, represented as rows with an inclusive ``start`` and an exclusive ``end``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from meterloom.functions.numbers import is_true


def merge_spans(spans: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans with the same ``keys``, computing ``aggregates`` for each merged span."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn(
        "opens", when(~is_true(col("start") <= prev_max_end), col("start"))
    )
    spans = spans.withColumn("start", F.max("opens").over(window))
    agg_exprs = {"end": F.max("end"), **aggregates}
    return spans.groupBy(*keys, "start").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
