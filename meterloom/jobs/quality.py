"""Data quality jobs for the live meter feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterloom.operators.coverage import find_missing_timestamps
from meterloom.operators.profiling import profile_nulls
from meterloom.operators.zero_runs import find_long_zero_runs
from meterloom.plans import anomalies, feed_health, gaps
from meterloom.plans.checks import run_checks
from meterloom.rules import DEFAULT_LIMIT_KWH, DUE_HOURS, MAX_NORMAL_ZEROS, SPIKE_SIGMAS
from meterloom.sources.feed import get_valid_readings
from meterloom.sources.store import Store
from meterloom.sources.tables import read_table, read_tables


def node_quality_checks(
    spark: SparkSession,
    data_dir: str,
    sigmas: float = SPIKE_SIGMAS,
    max_normal_zeros: int = MAX_NORMAL_ZEROS,
) -> DataFrame:
    """Count missing hours, negative readings, spikes and long zero runs per node."""
    valid_readings = get_valid_readings(read_table(spark, data_dir, "readings"))
    return run_checks(valid_readings, "reading_id", sigmas, max_normal_zeros).nodes


def feed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the large input feeds."""
    table_names = ("readings", "grid_states", "weather_history")
    return profile_nulls(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def missing_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected hourly timestamps that are missing for each node."""
    return find_missing_timestamps(
        get_valid_readings(read_table(spark, data_dir, "readings"))
    )


def gap_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each gap in a node's time series as an interval with a reason code."""
    intervals = gaps.classify_gaps(
        *read_tables(spark, data_dir, "readings", "node_registry")
    )
    return Store(spark, out_dir).write("gap_intervals", intervals)


def gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track missing hours per node and month, and flag nodes that have gaps after a complete month."""
    return gaps.compute_monthly_gap_trend(read_table(spark, data_dir, "readings"))


def negative_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages with negative energy values, which are invalid for consumption-only nodes."""
    return anomalies.find_negative_messages(read_table(spark, data_dir, "readings"))


def negative_sign_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each node's readings by sign, separating solar feed-in from invalid negative readings."""
    return anomalies.classify_readings_by_sign(
        *read_tables(spark, data_dir, "readings", "node_registry")
    )


def spike_readings(
    spark: SparkSession, data_dir: str, sigmas: float = SPIKE_SIGMAS
) -> DataFrame:
    """List messages more than ``sigmas`` standard deviations from their node's mean, with their z-scores."""
    return anomalies.find_spike_messages(
        read_table(spark, data_dir, "readings"), sigmas
    )


def upward_spike_preview(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each node's first ``count`` upward spikes, with its spike count and maximum value."""
    return anomalies.find_first_upward_spikes(
        read_table(spark, data_dir, "readings"), count
    )


def rolling_spike_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Overwrite the review queue with readings that are outliers relative to their node's rolling mean."""
    spikes = anomalies.find_rolling_spikes(
        read_table(spark, data_dir, "readings"), days
    )
    return Store(spark, out_dir).write("rolling_spike_queue", spikes)


def spike_source_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spike rates across meter firmware versions to help identify the root cause."""
    return anomalies.compute_spike_rates_by_firmware(
        *read_tables(spark, data_dir, "readings", "node_registry")
    )


def zero_runs(
    spark: SparkSession, data_dir: str, max_normal_zeros: int = MAX_NORMAL_ZEROS
) -> DataFrame:
    """List long runs of zero consumption, an early indicator of an outage or meter failure."""
    return find_long_zero_runs(
        get_valid_readings(read_table(spark, data_dir, "readings")),
        max_normal=max_normal_zeros,
    )


def zero_run_inspections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match long zero runs to fault tickets and create inspection orders for active customers' unmatched runs.

    ``inspection_orders`` holds one order per run, keyed by node and first reading.
    """
    store = Store(spark, out_dir)
    tables = read_tables(spark, data_dir, "readings", "fault_tickets", "node_registry")
    runs = store.write("explained_zero_runs", anomalies.explain_zero_runs(*tables))
    store.write(
        "inspection_orders",
        runs.filter(col("action") == "inspect").drop("ticket_ids", "action"),
    )
    return runs


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (node, timestamp) keys and classify them as redelivered, resent or conflicting."""
    return anomalies.find_duplicate_timestamps(read_table(spark, data_dir, "readings"))


def plausible_range_check(
    spark: SparkSession, data_dir: str, default_kwh: float = DEFAULT_LIMIT_KWH
) -> DataFrame:
    """List messages with values outside the physically plausible range for their node."""
    return anomalies.find_implausible_messages(
        *read_tables(spark, data_dir, "readings", "node_registry"), default_kwh
    )


def node_timeliness(
    spark: SparkSession, data_dir: str, due_hours: int = DUE_HOURS
) -> DataFrame:
    """Measure each node's arrival delays and the time since its last reading."""
    return feed_health.timeliness(
        *read_tables(spark, data_dir, "readings", "node_registry"), due_hours
    )


def quality_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every node on completeness, validity, consistency, accuracy, timeliness and uniqueness."""
    scores = feed_health.build_scorecard(
        *read_tables(spark, data_dir, "readings", "node_registry")
    )
    return Store(spark, out_dir).write("quality_scorecard", scores)


def daily_active_nodes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active node counts per day and trailing week to monitor rollout and drop-outs."""
    return feed_health.active_nodes(read_table(spark, data_dir, "readings"))


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate arrival delay quantiles per day."""
    return feed_health.compute_delay_quantiles(read_table(spark, data_dir, "readings"))
