"""Coverage and gap detection for each node's hourly readings.

A node's *expected timestamps* are its earliest timestamp and every wall-clock hour after it, up to its latest.
Only an exact match fills an expected timestamp, so a row counts if its offset from the start of the hour (its
*phase*) equals that of the node's first row. Missing hours are counted without materialising the hourly grid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lead,
    min_by,
    shiftleft,
    shiftright,
)

from meterloom.functions import hour_sets
from meterloom.functions.clock import (
    days_spanned,
    hourly,
    hours,
    start_of_day,
    interval_since_hour_start,
    whole_hours_between,
)
from meterloom.functions.columns import ColumnOrName
from meterloom.operators.node_days import with_day


def with_phase(series: DataFrame) -> DataFrame:
    """Add each row's ``day`` and ``phase``."""
    # Most rows are on the hour, and need no calendar arithmetic.
    phase = expr(
        "coalesce(CASE WHEN ts > hour_start THEN ts - hour_start END, INTERVAL 0 SECOND)"
    )
    return (
        with_day(series)
        .withColumn("hour_start", hourly("ts"))
        .withColumn("phase", phase)
        .drop("hour_start")
    )


def _timestamp_at_hour(hour: ColumnOrName) -> Column:
    return start_of_day("day") + (hours(hour) + col("phase"))


def _bitmap_time_bounds() -> list[Column]:
    """Return the ``first_ts`` and ``last_ts`` aggregates for the output of ``build_hour_bitmaps``."""
    return [
        F.min(_timestamp_at_hour(hour_sets.earliest("marks"))).alias("first_ts"),
        F.max(_timestamp_at_hour(hour_sets.latest("marks"))).alias("last_ts"),
    ]


def build_hour_bitmaps(
    series: DataFrame, *aggregates: Column, keys: Sequence[str] = ("node",)
) -> DataFrame:
    """Aggregate a series to one row per key, ``day`` and ``phase``, preserving every distinct timestamp.

    ``marks`` is a bitmap of the hours that have a row. Extra ``aggregates`` are computed in the same pass.
    """
    bitmap = hour_sets.collect_hours("ts").alias("marks")
    return with_phase(series).groupBy(*keys, "day", "phase").agg(bitmap, *aggregates)


def expected_hours(
    first_ts: ColumnOrName = "first_ts", last_ts: ColumnOrName = "last_ts"
) -> Column:
    """Count the expected timestamps from ``first_ts`` to ``last_ts``, inclusive."""
    return whole_hours_between(first_ts, last_ts) + 1


def compute_bitmap_coverage(
    bitmaps: DataFrame, *aggregates: Column, keys: Sequence[str] = ("node",)
) -> DataFrame:
    """Compute ``distinct_times``, ``expected_hours`` and ``missing_hours`` per key from ``build_hour_bitmaps`` output.

    Extra ``aggregates`` are applied in two stages, so each must keep its input column's name and be mergeable.
    """
    expected = expected_hours(F.min("first_ts"), F.max("last_ts"))
    return (
        bitmaps.groupBy(*keys, "phase")
        .agg(
            F.sum(bit_count("marks")).alias("times"),
            *_bitmap_time_bounds(),
            *aggregates,
        )
        .groupBy(*keys)
        .agg(
            F.sum("times").alias("distinct_times"),
            expected.alias("expected_hours"),
            (expected - min_by("times", "first_ts")).alias("missing_hours"),
            *aggregates,
        )
    )


def compute_node_coverage(series: DataFrame) -> DataFrame:
    """Compute ``distinct_times``, ``expected_hours`` and ``missing_hours`` per node."""
    return compute_bitmap_coverage(build_hour_bitmaps(series))


def _get_expected_range(bitmaps: DataFrame) -> DataFrame:
    """Return each node's first and last expected timestamp, and their ``phase``."""
    last_expected = col("first_ts") + hours(expected_hours() - 1)
    node_bounds = bitmaps.groupBy("node").agg(*_bitmap_time_bounds())
    return node_bounds.withColumns(
        {"last_ts": last_expected, "phase": interval_since_hour_start("first_ts")}
    )


def compute_daily_coverage(series: DataFrame) -> DataFrame:
    """Return ``phase`` and the ``expected`` and ``missing`` hour bitmaps for each node and expected ``day``."""
    bitmaps = build_hour_bitmaps(series)
    calendar = (
        _get_expected_range(bitmaps)
        .withColumn("day", explode(days_spanned("first_ts", "last_ts")))
        .select(
            "node",
            "day",
            "phase",
            hour_sets.hours_spanned("day", "first_ts", "last_ts").alias("expected"),
        )
    )
    return calendar.join(bitmaps, ["node", "day", "phase"], "left").select(
        "node",
        "day",
        "phase",
        "expected",
        hour_sets.hour_set_difference("expected", "marks").alias("missing"),
    )


def find_missing_timestamps(series: DataFrame) -> DataFrame:
    """Return one row per node and expected timestamp (``missing_ts``) that has no reading."""
    return (
        compute_daily_coverage(series)
        .filter(col("missing") != 0)
        .withColumn("hour", explode(hour_sets.members("missing")))
        .select("node", _timestamp_at_hour("hour").alias("missing_ts"))
    )


def find_gaps(series: DataFrame) -> DataFrame:
    """Find each node's runs of missing timestamps, as ``first_missing``, ``last_missing`` and ``hours``.

    Gaps are derived from the islands of consecutive readings around them, so a gap is never expanded beyond one row.
    """
    bitmaps = build_hour_bitmaps(series)
    bounds = _get_expected_range(bitmaps)
    starts = hour_sets.members(
        hour_sets.hour_set_difference("marks", shiftleft("marks", 1))
    )
    ends = hour_sets.members(
        hour_sets.hour_set_difference("marks", shiftright("marks", 1))
    )
    islands = bitmaps.join(bounds, ["node", "phase"]).select(
        "*", inline(arrays_zip(starts, ends)).alias("a", "b")
    )
    next_start = lead(_timestamp_at_hour("a")).over(
        Window.partitionBy("node").orderBy("day", "a")
    )
    gaps = islands.select(
        "node",
        (_timestamp_at_hour("b") + hours(1)).alias("first_missing"),
        coalesce(next_start - hours(1), "last_ts").alias("last_missing"),
    )
    return gaps.withColumn(
        "hours", expected_hours("first_missing", "last_missing")
    ).filter("hours > 0")
