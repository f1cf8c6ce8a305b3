"""Three views of the live meter feed: valid rows, deduplicated messages and current readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from meterloom.functions.clock import hourly
from meterloom.functions.numbers import finite
from meterloom.operators.node_days import NODE_DAY_KEYS, partition_by_node_day, with_day


def has_node_and_time() -> Column:
    """Return whether a feed row has a non-null node and timestamp."""
    return col("node").isNotNull() & col("ts").isNotNull()


def get_valid_readings(readings: DataFrame) -> DataFrame:
    """Return rows with a node and timestamp, including duplicates. NaN and infinite ``kwh`` values become null."""
    return readings.filter(has_node_and_time()).withColumn("kwh", finite("kwh"))


def messages(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``reading_id`` with the given columns. Redelivered messages are exact duplicates."""
    return readings.select("reading_id", *columns).distinct()


def latest_message_agg(condition: Column | None = None) -> Column:
    """Aggregate to the latest message's ``received_at``, ``reading_id`` and ``kwh``, breaking ties by highest ID."""
    message = struct("received_at", "reading_id", "kwh")
    return F.max(message if condition is None else when(condition, message))


def deduplicate_by_node_and_time(readings: DataFrame) -> DataFrame:
    """Keep the latest row per node and timestamp. With partial aggregation, each task shuffles one row per key."""
    return (
        readings.groupBy("ts", *NODE_DAY_KEYS)
        .agg(latest_message_agg().alias("newest"))
        .select("ts", *NODE_DAY_KEYS, "newest.*")
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the current readings (the latest message per node and timestamp), with no partitioning guarantee."""
    return deduplicate_by_node_and_time(with_day(get_valid_readings(readings)))


def current_readings(readings: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Return the latest message per node and timestamp, even if ``kwh`` is null, partitioned by node and ``day``.

    Spark does not prune columns from this shuffle, so list any unneeded columns in ``without``.
    """
    return partition_by_node_day(get_latest_readings(readings).drop(*without))


def get_latest_non_null_readings(readings: DataFrame) -> DataFrame:
    """Return the current readings whose ``kwh`` is not null."""
    return current_readings(readings).filter("kwh IS NOT NULL")


def node_loads(series: DataFrame, *extra_cols: str) -> DataFrame:
    """Count ``readings`` and sum ``kwh`` per node and ``hour_start``. The sum is null if all values are null."""
    return series.groupBy(
        *NODE_DAY_KEYS, *extra_cols, hourly("ts").alias("hour_start")
    ).agg(count("*").alias("readings"), F.sum("kwh").alias("kwh"))
