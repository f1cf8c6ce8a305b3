"""Idempotent, order-independent backfills of time series from multiple sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from meterloom.functions import hour_sets
from meterloom.functions.clock import (
    day_of,
    days_spanned,
    hour_start,
    hours,
    start_of_day,
)
from meterloom.functions.numbers import finite, zero_if_null
from meterloom.operators.joins import union_tables
from meterloom.plans.consumption import date_range
from meterloom.sources.feed import latest_message_agg, get_valid_readings
from meterloom.sources.forecasts import MEASURES

# Each source has its own columns so that the archive and the feed can be loaded independently.
HISTORY_SCHEMA = "node string, ts timestamp_ntz, archive_kwh double, archive_lines bigint, feed_kwh double, feed_rows bigint"

WEATHER_SCHEMA = ", ".join(
    [
        "area bigint, time_utc timestamp_ntz, origin string, fetched_at timestamp_ntz, payload_id bigint, position int"
    ]
    + [f"{measure} double" for measure in MEASURES]
)

# Weather data origins, from lowest to highest priority.
_ORIGINS = ["missing", "forecast", "observed"]


def build_archive_history(reading_lines: DataFrame) -> DataFrame:
    """Return the total energy and line count for each meter file and timestamp."""
    grouped = reading_lines.groupBy(col("file_node").alias("node"), "ts")
    return grouped.agg(
        F.sum("kwh").alias("archive_kwh"), count("*").alias("archive_lines")
    )


def build_feed_history(readings: DataFrame) -> DataFrame:
    """Return the latest value and row count for each node and timestamp in the feed."""
    grouped = get_valid_readings(readings).groupBy("ts", "node")
    return grouped.agg(
        latest_message_agg()["kwh"].alias("feed_kwh"), count("*").alias("feed_rows")
    )


def merge_history(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Upsert ``loaded`` into ``stored``, replacing a source's columns only where the load has data for that source.

    Both sides are unique on node and timestamp, and neither key is ever null. A groupBy would therefore fill each
    task's memory during partial aggregation without reducing the shuffle, and the join has no key skew.
    """
    joined = stored.alias("old").join(loaded.alias("new"), ["ts", "node"], "full")
    merged_columns = [
        when(isnotnull(f"new.{count_col}"), col(f"new.{name}"))
        .otherwise(col(f"old.{name}"))
        .alias(name)
        for kwh_col, count_col in (
            ("archive_kwh", "archive_lines"),
            ("feed_kwh", "feed_rows"),
        )
        for name in (kwh_col, count_col)
    ]
    return joined.select("ts", "node", *merged_columns)


def resolve_history(stored: DataFrame) -> DataFrame:
    """Return one value per node and timestamp. The feed overrides the archive, even when its value is null."""
    is_from_feed = isnotnull("feed_rows")
    return stored.select(
        "node",
        "ts",
        when(is_from_feed, col("feed_kwh")).otherwise(col("archive_kwh")).alias("kwh"),
        when(is_from_feed, "feed").otherwise("archive").alias("source"),
        *(
            zero_if_null(count_col).alias(count_col)
            for count_col in ("archive_lines", "feed_rows")
        ),
    )


def summarize_sources(history: DataFrame) -> DataFrame:
    """Return the row count, node count and date range of each source in a resolved history."""
    return history.groupBy("source").agg(
        count("*").alias("rows"), count_distinct("node").alias("nodes"), *date_range()
    )


def best_weather(*offers: DataFrame) -> DataFrame:
    """Select the row with the highest-priority origin per area and hour, preferring the latest among forecasts."""
    priority = array_position(lit(_ORIGINS), col("origin")).alias("trust")
    best = F.max(
        struct(priority, "origin", "fetched_at", "payload_id", "position", *MEASURES)
    )
    return (
        union_tables(*offers)
        .groupBy("time_utc", "area")
        .agg(best.alias("best"))
        .select("area", "time_utc", "best.*")
    )


def get_weather_candidates(
    weather_history: DataFrame, forecast_entries: DataFrame
) -> DataFrame:
    """Return the observations and forecast entries that fall on the hour and have at least one non-null measure."""
    observed = weather_history.withColumns(
        {name: finite(name) for name in MEASURES} | {"origin": lit("observed")}
    )
    candidates = union_tables(
        observed, forecast_entries.withColumn("origin", lit("forecast"))
    )
    return candidates.filter(col("time_utc") == hour_start("time_utc")).dropna(
        "all", subset=MEASURES
    )


def build_missing_hour_rows(series: DataFrame) -> DataFrame:
    """Generate a 'missing' placeholder row for every absent hour between each area's first and last timestamps."""
    daily_coverage = series.groupBy("area", day_of("time_utc").alias("filled_day")).agg(
        F.min("time_utc").alias("first"),
        F.max("time_utc").alias("last"),
        hour_sets.collect_hours("time_utc").alias("filled"),
    )
    # Extend each day's span to the hour before the first row of the next day that has data.
    next_first_ts = lead("first").over(Window.partitionBy("area").orderBy("filled_day"))
    spans = daily_coverage.withColumn(
        "last", coalesce(next_first_ts - hours(1), "last")
    )
    covered_hours = when(col("day") == col("filled_day"), col("filled"))
    missing_hours = hour_sets.hour_set_difference(
        hour_sets.hours_spanned("day", "first", "last"), covered_hours
    )
    # An explicit count stops AQE from coalescing the small daily rows into one partition before they explode to hours.
    num_partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        spans.withColumn("day", explode(days_spanned("first", "last")))
        .select("area", "day", missing_hours.alias("empty"))
        .filter(col("empty") != 0)
        .repartition(num_partitions, "area", "day")
        .withColumn("hour", explode(hour_sets.members("empty")))
        .select(
            "area",
            (start_of_day("day") + hours("hour")).alias("time_utc"),
            lit("missing").alias("origin"),
        )
    )
