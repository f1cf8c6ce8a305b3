"""Detection of long runs of consecutive zero readings (gaps and islands) without sorting a whole node.

A series is modelled as *segments*, each a count of zeros optionally preceded by a break. A segment
without a break continues the previous one. Within a time block, only the first and last segments can
still grow; the others are complete and are dropped unless they exceed the threshold. Merging over
progressively larger blocks finds runs of any length while keeping every window partition small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
)

from meterloom.functions.clock import start_of_day
from meterloom.operators.joins import join_lookup, union_tables
from meterloom.operators.lineage import stage
from meterloom.operators.node_days import NODE_DAY_KEYS, with_day
from meterloom.rules import MAX_NORMAL_ZEROS

# Rows with the same timestamp (e.g. from a meter with a stuck clock) are processed in blocks of 2**16 IDs.
_ID_BLOCK_BITS = 16


def is_zero() -> Column:
    """Return whether ``kwh`` is zero; false for null."""
    return col("kwh").eqNullSafe(0)


def _merge_run_segments(
    segments: DataFrame, block_keys: list[str], max_normal: int
) -> DataFrame:
    # Complete runs need no further merging, so each passes through in its own window partition.
    keys = [*block_keys, "complete_at"]
    block_window = Window.partitionBy(*keys).orderBy("place")
    break_count = count_if("broken")
    numbered = segments.withColumns(
        {
            "piece": break_count.over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "last_piece": break_count.over(
                block_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return (
        numbered.filter("run_rows > 0 OR piece = last_piece")
        .groupBy(*keys, "piece", "last_piece")
        .agg(
            F.min("place").alias("place"),
            F.min("first_zero").alias("first_zero"),
            F.max("last_ts").alias("last_ts"),
            F.sum("run_rows").alias("run_rows"),
        )
        .withColumns(
            {
                "broken": expr("piece > 0"),
                "complete_at": expr(
                    "if(piece > 0 AND piece < last_piece, first_zero, complete_at)"
                ),
                "ongoing": expr("piece = last_piece AND complete_at IS NULL"),
            }
        )
        .filter(isnull("complete_at") | (col("run_rows") > max_normal))
    )


def find_zero_runs_across_days(
    zero_day_rows: DataFrame,
    zero_free_days: DataFrame,
    order_col: str,
    max_normal: int,
    repeats: bool = False,
) -> DataFrame:
    """Find runs like ``find_long_zero_runs``, given the rows of days with a zero and a table of the other days.

    Both inputs need a ``day``. Set ``repeats`` if timestamps may be duplicated, to merge them before sorting each day.
    """
    zero_day_rows = zero_day_rows.select(
        "node", "day", "ts", col(order_col).alias("id"), (~is_zero()).alias("broken")
    )
    row_counts = (
        zero_day_rows.groupBy(*zero_day_rows.columns).count()
        if repeats
        else zero_day_rows.withColumn("count", lit(1))
    )
    segments = row_counts.selectExpr(
        "*",
        "struct(ts, id) AS place",
        "if(broken, NULL, struct(ts, id)) AS first_zero",
        "if(broken, NULL, ts) AS last_ts",
        "if(broken, 0, count) AS run_rows",
        "cast(NULL AS struct<ts: timestamp_ntz, id: bigint>) AS complete_at",
        f"shiftright(id, {_ID_BLOCK_BITS}) AS id_block",
    )
    if repeats:
        segments = _merge_run_segments(
            segments, [*NODE_DAY_KEYS, "ts", "id_block"], max_normal
        )
    segments = _merge_run_segments(segments, NODE_DAY_KEYS, max_normal)
    day_breaks = zero_free_days.select(
        "node",
        struct(start_of_day("day").alias("ts")).alias("place"),
        lit(True).alias("broken"),
    )
    return (
        _merge_run_segments(union_tables(segments, day_breaks), ["node"], max_normal)
        .filter(col("run_rows") > max_normal)
        .selectExpr(
            "node",
            f"first_zero.id AS first_{order_col}",
            "first_zero.ts AS first_ts",
            "last_ts",
            "run_rows",
            "ongoing",
        )
    )


def zero_day_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count (``rows``) and ``has_zero`` flag per node and day."""
    return [count("*").alias("rows"), bool_or(is_zero()).alias("has_zero")]


def find_zero_days(series: DataFrame, order_col: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows of node-days that contain a zero, and the ``zero_day_aggregates`` of all node-days."""
    series = with_day(series)
    daily_stats = stage(series.groupBy(*NODE_DAY_KEYS).agg(*zero_day_aggregates()))
    return (
        join_lookup(
            series,
            daily_stats.filter("has_zero"),
            NODE_DAY_KEYS,
            "left_semi",
            spread_by=order_col,
            key_rows="rows",
        ),
        daily_stats,
    )


def find_long_zero_runs(
    series: DataFrame, order_col: str = "reading_id", max_normal: int = MAX_NORMAL_ZEROS
) -> DataFrame:
    """Return one row per maximal run of more than ``max_normal`` zeros, ordering readings by ``ts`` and ``order_col``.

    Duplicate rows count towards a run. A non-zero or null value ends a run; a time gap does not. A run is
    ``ongoing`` if its node has no later row. Only the rows of days that contain a zero are sorted.
    """
    zero_day_rows, daily_stats = find_zero_days(series, order_col)
    return find_zero_runs_across_days(
        zero_day_rows,
        daily_stats.filter("NOT has_zero"),
        order_col,
        max_normal,
        repeats=True,
    )
