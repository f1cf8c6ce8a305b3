"""Billed energy as of each month's close, and adjustments for late-arriving readings.

A month closes at the start of the next. The feed is reduced once to the versions of each reading that were
current at any close, which avoids replaying the history month by month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lead, when

from meterloom.functions.clock import start_of_month, year_month
from meterloom.functions.numbers import is_true, round_half_even, total
from meterloom.operators.joins import join_lookup, union_tables
from meterloom.operators.lineage import stage
from meterloom.operators.spikes import (
    daily_moment_aggregates,
    is_spike,
    with_pooled_bands,
)
from meterloom.sources.feed import messages, latest_message_agg, get_valid_readings


def _get_monthly_versions(df: DataFrame) -> DataFrame:
    """Return the latest value per node, timestamp and arrival month, with the month in which it was superseded."""
    next_arrival = lead("arrived").over(
        Window.partitionBy("ts", "node").orderBy("arrived")
    )
    versions = df.groupBy("ts", "node", "arrived").agg(
        latest_message_agg()["kwh"].alias("kwh")
    )
    return versions.select(
        "node",
        start_of_month("ts").alias("month"),
        "kwh",
        "arrived",
        next_arrival.alias("replaced"),
    )


def _is_current_at_close() -> Column:
    """Return whether a version was current at the close of ``month``."""
    return (col("arrived") <= col("month")) & ~is_true(col("replaced") <= col("month"))


def _bands(versions: DataFrame) -> DataFrame:
    """Compute the node's band at month close and its current band, for each node and month with a reading."""
    moments = versions.groupBy("node", "arrived", "replaced").agg(
        *daily_moment_aggregates()
    )
    node_months = versions.groupBy("node", "month").agg(count("*").alias("rows"))

    def pool_moments(
        partial_moments: DataFrame, keys: list[str], prefix: str
    ) -> DataFrame:
        aggregates = (
            F.max(f"node_{stat}").alias(f"{prefix}_{stat}") for stat in ("mean", "std")
        )
        return with_pooled_bands(partial_moments, keys).groupBy(*keys).agg(*aggregates)

    billed_bands = pool_moments(
        node_months.join(moments, "node").filter(_is_current_at_close()),
        ["node", "month"],
        "billed",
    )
    final_bands = pool_moments(moments.filter("replaced IS NULL"), ["node"], "final")
    return node_months.join(billed_bands, ["node", "month"], "left").join(
        final_bands, "node"
    )


def compute_closed_month_adjustments(readings: DataFrame) -> DataFrame:
    """Compute the energy billed at close, the current billable energy and the adjustment per node and closed month."""
    valid_readings = get_valid_readings(readings).withColumns(
        {"month": start_of_month("ts"), "arrived": start_of_month("received_at")}
    )
    versions = stage(_get_monthly_versions(valid_readings))
    versions_with_bands = join_lookup(
        versions, _bands(versions), ["node", "month"], spread_by="kwh", key_rows="rows"
    )
    late_messages = messages(valid_readings.filter("arrived > month"), "node", "month")

    def sum_billable_kwh(prefix: str, is_current: Column) -> Column:
        is_billable = (
            is_current
            & (col("kwh") >= 0)
            & ~is_spike(mean=f"{prefix}_mean", std=f"{prefix}_std")
        )
        return round_half_even(total("kwh", is_billable), 3).alias(f"{prefix}_kwh")

    node_months = union_tables(versions_with_bands, late_messages).groupBy(
        "node", "month"
    )
    node_months = node_months.agg(
        sum_billable_kwh("billed", _is_current_at_close()),
        sum_billable_kwh("final", isnull("replaced")),
        count("reading_id").alias("late_messages"),
    )
    adjustment = F.round(col("final_kwh") - col("billed_kwh"), 3)
    return node_months.filter(
        col("month") < readings.agg(start_of_month(F.max("received_at"))).scalar()
    ).select(
        "node",
        year_month("month").alias("year_month"),
        "billed_kwh",
        "final_kwh",
        adjustment.alias("adjustment_kwh"),
        when(adjustment > 0, "charge")
        .when(adjustment < 0, "credit")
        .otherwise("none")
        .alias("action"),
        "late_messages",
    )
