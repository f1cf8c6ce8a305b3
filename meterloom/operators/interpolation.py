"""Linear interpolation of flagged values and gaps in a time series."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from meterloom.functions.clock import hours, seconds_between, whole_hours_between
from meterloom.operators.node_days import NODE_DAY_KEYS, join_on_node_day, with_day

# Long gaps are filled in chunks of this size to bound the size of each generated array.
_HOURS_PER_ARRAY = 1000


def _previous_non_null(col_name: str, window: WindowSpec) -> Column:
    return expr(f"lag({col_name}) IGNORE NULLS").over(window)


def _next_non_null(col_name: str, window: WindowSpec) -> Column:
    return expr(f"lead({col_name}) IGNORE NULLS").over(window)


def _interpolate_linear(ts_col: str) -> Column:
    """Linearly interpolate ``kwh`` at ``ts_col`` between the ``before`` and ``after`` points."""
    fraction = try_divide(
        seconds_between("before.ts", ts_col), seconds_between("before.ts", "after.ts")
    )
    return col("before.kwh") + fraction * (col("after.kwh") - col("before.kwh"))


def interpolate_marked(series: DataFrame, flag_col: str) -> DataFrame:
    """Add ``clean_kwh``, interpolating flagged rows between the nearest unflagged values on either side.

    If only one side has such a value, that value is used. Unflagged rows keep their ``kwh``. Neighbours
    are looked up within the day first, then in a table of each day's first and last valid value.
    """
    valid_point = when(col("kwh").isNotNull() & ~col(flag_col), struct("ts", "kwh"))
    df = with_day(series).withColumn("good", valid_point)

    node_window = Window.partitionBy("node").orderBy("day")
    cross_day_neighbours = (
        df.groupBy(*NODE_DAY_KEYS)
        .agg(
            F.min("good").alias("first_good"),
            F.max("good").alias("last_good"),
            bool_or(flag_col).alias("needed"),
        )
        .withColumns(
            {
                "before": _previous_non_null("last_good", node_window),
                "after": _next_non_null("first_good", node_window),
            }
        )
        .filter("needed")
    )

    day_window = Window.partitionBy(*NODE_DAY_KEYS).orderBy("ts")
    df = join_on_node_day(df, cross_day_neighbours, "left").withColumns(
        {
            "before": coalesce(_previous_non_null("good", day_window), "before"),
            "after": coalesce(_next_non_null("good", day_window), "after"),
        }
    )
    clean_kwh = when(
        col(flag_col), coalesce(_interpolate_linear("ts"), "before.kwh", "after.kwh")
    ).otherwise(col("kwh"))
    return df.select(*series.columns, clean_kwh.alias("clean_kwh"))


def fill_hourly_gaps(
    loads: DataFrame, max_gap_hours: int, *passthrough_cols: str
) -> DataFrame:
    """Add the missing hours between each node's first and last ``hour_start``, and label each row's ``origin``.

    Hours with a ``kwh`` are 'measured'. Gaps of up to ``max_gap_hours`` between them are 'interpolated',
    and all other hours are 'unfilled'. ``loads`` must have at most one row per node and clock hour.
    ``passthrough_cols`` are preserved, and are null in the added rows.
    """
    node_window = Window.partitionBy("node").orderBy("hour_start")
    hours_to_next = coalesce(
        whole_hours_between("hour_start", lead("hour_start").over(node_window)), lit(1)
    )
    before = coalesce("good", _previous_non_null("good", node_window))
    after = _next_non_null("good", node_window)
    original_values = {
        name: when(col("step") == 0, col(name)) for name in ("kwh", *passthrough_cols)
    }
    hourly_grid = (
        loads.withColumn(
            "good", expr("if(kwh IS NULL, NULL, struct(hour_start AS ts, kwh))")
        )
        .withColumns({"steps": hours_to_next, "before": before, "after": after})
        .withColumn(
            "first_step", expr(f"explode(sequence(0, steps - 1, {_HOURS_PER_ARRAY}))")
        )
        .withColumn(
            "step",
            expr(
                f"explode(sequence(first_step, least(first_step + {_HOURS_PER_ARRAY}, steps) - 1))"
            ),
        )
        .withColumns(
            {"hour_start": col("hour_start") + hours("step"), **original_values}
        )
    )
    is_short_gap = col("after.ts") <= col("before.ts") + hours(max_gap_hours + 1)
    return hourly_grid.select(
        "node",
        "hour_start",
        coalesce("kwh", when(is_short_gap, _interpolate_linear("hour_start"))).alias(
            "kwh"
        ),
        when(isnotnull("kwh"), "measured")
        .when(is_short_gap, "interpolated")
        .otherwise("unfilled")
        .alias("origin"),
        *passthrough_cols,
    )
