"""Validated meter series: daily aggregates, data quality flags and billing totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from meterloom.functions.clock import start_of_month, year_month
from meterloom.functions.numbers import zero_if_null, total
from meterloom.operators.coverage import find_missing_timestamps
from meterloom.operators.joins import union_tables
from meterloom.operators.node_days import NODE_DAY_KEYS, join_on_node_day
from meterloom.operators.spikes import is_spike, with_bands_preserving_partitioning
from meterloom.operators.time_joins import join_as_of
from meterloom.operators.zero_runs import (
    is_zero,
    find_zero_runs_across_days,
    zero_day_aggregates,
)
from meterloom.plans.gaps import compute_monthly_coverage
from meterloom.rules import MAX_NORMAL_ZEROS
from meterloom.sources.feed import current_readings


def build_daily_series(readings: DataFrame) -> DataFrame:
    """Aggregate current readings per node and day: count, sum, min, max and the timestamp of the max."""
    peak_reading = F.min(when(col("kwh").isNotNull(), struct(-col("kwh"), "ts")))
    return (
        current_readings(readings)
        .groupBy(*NODE_DAY_KEYS)
        .agg(
            count("*").alias("readings"),
            total("kwh").alias("total_kwh"),
            F.min("kwh").alias("min_kwh"),
            F.max("kwh").alias("max_kwh"),
            peak_reading["ts"].alias("max_ts"),
        )
        .select("node", "day", "readings", "total_kwh", "min_kwh", "max_kwh", "max_ts")
    )


def flag_readings(latest_readings: DataFrame) -> DataFrame:
    """Add ``is_spike`` and the first matching ``flag`` to current readings: no_value, negative, zero_run or spike.

    All other readings are flagged 'valid'. Every step reuses the input partitioning; only zeros are shuffled again.
    """
    daily_stats = latest_readings.groupBy(*NODE_DAY_KEYS).agg(*zero_day_aggregates())
    # Avoid a semi join: Spark would push it below the shared shuffle, causing that shuffle to run again.
    zero_day_rows = join_on_node_day(
        latest_readings, daily_stats.filter("has_zero").select(*NODE_DAY_KEYS)
    )
    # Current readings are unique per node and timestamp, so a constant tiebreaker is enough.
    zero_day_rows = zero_day_rows.withColumn("tie", lit(0).cast("bigint"))
    zero_runs = find_zero_runs_across_days(
        zero_day_rows, daily_stats.filter("NOT has_zero"), "tie", MAX_NORMAL_ZEROS
    )
    run_intervals = zero_runs.selectExpr(
        "node", "first_ts AS start", "last_ts AS end", "true AS in_run"
    )
    spike_checked = with_bands_preserving_partitioning(latest_readings).select(
        *latest_readings.columns, is_spike().alias("is_spike")
    )
    flag = (
        when(col("kwh").isNull(), "no_value")
        .when(col("kwh") < 0, "negative")
        .when(col("in_run"), "zero_run")
        .when(col("is_spike"), "spike")
        .otherwise("valid")
    )
    combined = union_tables(
        spike_checked.filter(~is_zero()),
        join_as_of(spike_checked.filter(is_zero()), run_intervals, "in_run"),
    )
    return combined.select(*latest_readings.columns, "is_spike", flag.alias("flag"))


def build_flagged_series(readings: DataFrame) -> DataFrame:
    """Flag readings without changing their values, and add a 'missing' row for each expected hour with no reading."""
    latest_readings = current_readings(readings, without=["received_at"])
    gaps = find_missing_timestamps(latest_readings).selectExpr(
        "node", "missing_ts AS ts", "'missing' AS flag"
    )
    return union_tables(flag_readings(latest_readings), gaps).select(
        "node", "ts", year_month("ts").alias("year_month"), "reading_id", "kwh", "flag"
    )


def count_flags(flagged_series: DataFrame) -> DataFrame:
    """Count rows per month and flag."""
    return flagged_series.groupBy("year_month", "flag").agg(count("*").alias("rows"))


def control_total_aggregates() -> list[Column]:
    """Return control total aggregates that detect changes in the ``rows`` counts per month and flag."""
    return [
        array_join(sort_array(collect_set("year_month")), " ").alias("months"),
        total("rows").alias("rows"),
        total(col("rows") * pmod(xxhash64("year_month", "flag"), lit(1 << 16))).alias(
            "checksum"
        ),
    ]


def build_billing_items(readings: DataFrame) -> DataFrame:
    """Return one row per current reading with a ``hold_reason``, plus one row per node and day summing the rest."""
    hold_reason = (
        when(col("kwh").isNull(), "no_value")
        .when(col("kwh") < 0, "negative")
        .when(is_spike(), "spike")
    )
    held_reading_keys = (
        when(isnotnull("hold_reason"), col(name)).alias(name)
        for name in ("ts", "reading_id")
    )
    return (
        with_bands_preserving_partitioning(current_readings(readings))
        .withColumn("hold_reason", hold_reason)
        .groupBy(*NODE_DAY_KEYS, *held_reading_keys, "hold_reason")
        .agg(F.sum("kwh").alias("kwh"))
    )


def compute_monthly_billing(billing_items: DataFrame, readings: DataFrame) -> DataFrame:
    """Sum billable and held energy per node and month. A month is ``ready`` when nothing is held or missing."""
    is_held = col("hold_reason").isNotNull()
    monthly_totals = billing_items.groupBy(
        "node", start_of_month("day").alias("month")
    ).agg(
        total("kwh", ~is_held).alias("billable_kwh"),
        total("kwh", is_held).alias("held_kwh"),
        count_if(is_held).alias("held_readings"),
    )
    return monthly_totals.join(
        compute_monthly_coverage(readings), ["node", "month"], "left"
    ).select(
        "node",
        year_month("month").alias("year_month"),
        "billable_kwh",
        "held_kwh",
        "held_readings",
        zero_if_null("missing_hours").alias("missing_hours"),
        (col("held_readings") + zero_if_null("missing_hours") == 0).alias("ready"),
    )
