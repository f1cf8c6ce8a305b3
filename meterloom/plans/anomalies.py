"""Detection and diagnosis of anomalous readings in the live feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    signum,
    try_divide,
    when,
)

from meterloom.functions.numbers import finite, total
from meterloom.operators.joins import join_lookup, prefilter_by_keys
from meterloom.operators.lineage import checkpoint, stage
from meterloom.operators.ordering import top_n_per_group
from meterloom.operators.rolling import find_rolling_outliers
from meterloom.operators.spikes import (
    is_spike,
    with_bands,
    with_bands_preserving_partitioning,
    z_score,
)
from meterloom.operators.time_joins import join_overlapping
from meterloom.operators.zero_runs import find_long_zero_runs
from meterloom.rules import DEFAULT_LIMIT_KWH, MIN_HISTORY_VALUES, SPIKE_SIGMAS
from meterloom.sources.feed import (
    get_latest_non_null_readings,
    messages,
    get_latest_readings,
    get_valid_readings,
)


def find_negative_messages(readings: DataFrame) -> DataFrame:
    """Return each message with negative energy, with its number of copies and its node's negative row count."""
    negatives = get_valid_readings(readings.filter(col("kwh") < 0)).filter(
        col("kwh").isNotNull()
    )
    message_counts = negatives.groupBy("reading_id", "node", "ts", "kwh").agg(
        count("*").alias("copies")
    )
    node_counts = message_counts.groupBy("node").agg(
        F.sum("copies").alias("node_negatives")
    )
    return join_lookup(
        message_counts, node_counts, "node", spread_by="reading_id"
    ).select(*message_counts.columns, "node_negatives")


def classify_readings_by_sign(
    readings: DataFrame, node_registry: DataFrame
) -> DataFrame:
    """Aggregate each node's latest readings by sign. Negative values count as feed-in only for registered prosumers."""
    by_sign = (
        get_latest_readings(readings)
        .groupBy("node", signum("kwh").alias("sign"))
        .agg(
            count("*").alias("readings"),
            total("kwh").alias("total_kwh"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    sign_class = (
        when(col("sign").isNull(), "no_value")
        .when(col("sign") > 0, "consumption")
        .when(col("sign") == 0, "zero")
        .when(col("prosumer"), "feed_in")
        .otherwise("invalid_negative")
    )
    return by_sign.join(node_registry, "node", "left").select(
        "node",
        sign_class.alias("sign_class"),
        "readings",
        "total_kwh",
        "first_ts",
        "last_ts",
    )


def find_spike_messages(readings: DataFrame, sigmas: float = SPIKE_SIGMAS) -> DataFrame:
    """Return each message outside the band computed from all its node's rows, with that band and its z-score."""
    spikes = with_bands(get_valid_readings(readings)).filter(is_spike(sigmas))
    return (
        spikes.groupBy("reading_id", "node", "ts", "kwh")
        .agg(F.max("node_mean").alias("node_mean"), F.max("node_std").alias("node_std"))
        .withColumn("z_score", z_score())
    )


def find_first_upward_spikes(
    readings: DataFrame, n: int = 10, sigmas: float = SPIKE_SIGMAS
) -> DataFrame:
    """Return each node's first ``n`` upward spikes, with the count and maximum of all its upward spikes."""
    upward_spikes = with_bands(get_valid_readings(readings)).filter(
        is_spike(sigmas) & (z_score() > 0)
    )
    spikes = checkpoint(
        upward_spikes.select(
            "node", "ts", "reading_id", "kwh", z_score().alias("z_score")
        )
    )
    node_stats = spikes.groupBy("node").agg(
        count("*").alias("node_spikes"), F.max("kwh").alias("worst_kwh")
    )
    return (
        top_n_per_group(spikes, ["node"], ["ts", "reading_id"], n)
        .join(node_stats, "node")
        .select("node", "position", "ts", "kwh", "z_score", "node_spikes", "worst_kwh")
    )


def find_rolling_spikes(
    readings: DataFrame, window_days: int = 7, sigmas: float = SPIKE_SIGMAS
) -> DataFrame:
    """Return the latest readings that are outliers relative to their node's preceding ``window_days`` days."""
    series = get_latest_non_null_readings(readings).select(
        "day", "node", "ts", "reading_id", "kwh"
    )
    return (
        find_rolling_outliers(series, window_days, sigmas)
        .filter(col("history_count") >= MIN_HISTORY_VALUES)
        .drop("day")
    )


def with_spike_rates(groups: DataFrame) -> DataFrame:
    """Add each group's spikes per 1,000 values and its ratio to the overall rate, from ``value_count`` and ``spikes``."""
    groups = checkpoint(
        groups.withColumn(
            "spikes_per_1000", try_divide(1000.0 * col("spikes"), "value_count")
        )
    )
    overall_rate = groups.agg(
        try_divide(1000.0 * F.sum("spikes"), F.sum("value_count"))
    ).scalar()
    return groups.withColumn(
        "relative_rate", try_divide("spikes_per_1000", overall_rate)
    )


def compute_spike_rates_by_firmware(
    readings: DataFrame, node_registry: DataFrame
) -> DataFrame:
    """Compute spikes per 1,000 latest values for each firmware version, and the ratio to the fleet-wide rate."""
    node_counts = (
        with_bands_preserving_partitioning(get_latest_non_null_readings(readings))
        .groupBy("node")
        .agg(count("*").alias("value_count"), count_if(is_spike()).alias("spikes"))
    )
    return with_spike_rates(
        node_counts.join(node_registry, "node", "left")
        .groupBy(coalesce("firmware", lit("unknown")).alias("firmware"))
        .agg(
            count("*").alias("nodes"),
            count_if(col("spikes") > 0).alias("nodes_with_spikes"),
            F.sum("value_count").alias("value_count"),
            F.sum("spikes").alias("spikes"),
        )
    )


def duplicate_type() -> Column:
    """Classify rows grouped by node and timestamp as 'conflict', 'resent' (new ID), 'redelivered' or null."""
    values_differ = (F.min("kwh") < F.max("kwh")) | count("kwh").between(
        1, count("*") - 1
    )
    return (
        when(values_differ, "conflict")
        .when(F.min("reading_id") < F.max("reading_id"), "resent")
        .when(count("*") > 1, "redelivered")
    )


def find_duplicate_timestamps(readings: DataFrame) -> DataFrame:
    """Return each duplicated node and timestamp, with its ``duplicate_type`` and distinct message and value counts."""
    valid_readings = get_valid_readings(readings)
    timestamp_stats = valid_readings.groupBy("node", "ts").agg(
        count("*").alias("row_count"),
        when(duplicate_type() == "redelivered", 1)
        .otherwise(2)
        .cast("bigint")
        .alias("messages"),
        when(duplicate_type() == "conflict", 2)
        .otherwise(1)
        .cast("bigint")
        .alias("distinct_values"),
        F.min("kwh").alias("min_kwh"),
        F.max("kwh").alias("max_kwh"),
        duplicate_type().alias("kind"),
    )
    duplicates = stage(timestamp_stats.filter("row_count > 1"))
    # The counts above are exact for two-row groups and pure redeliveries. Only the few other groups are recounted by ID.
    needs_recount = expr("row_count > 2 AND messages > 1")
    to_recount = duplicates.filter(needs_recount).drop("messages", "distinct_values")
    value_counts = (
        messages(
            prefilter_by_keys(valid_readings, to_recount, "node", "ts"),
            "node",
            "ts",
            "kwh",
        )
        .groupBy("node", "ts", "kwh")
        .count()
    )
    exact_counts = value_counts.groupBy("node", "ts").agg(
        F.sum("count").alias("messages"), count("*").alias("distinct_values")
    )
    return duplicates.filter(~needs_recount).unionByName(
        to_recount.join(exact_counts, ["node", "ts"])
    )


def limit_kwh(default_kwh: float = DEFAULT_LIMIT_KWH) -> Column:
    """Return the node's registered ``max_kwh`` if it is finite and positive, otherwise ``default_kwh``."""
    return when(finite("max_kwh") > 0, col("max_kwh")).otherwise(default_kwh)


def with_limits(
    df: DataFrame, node_registry: DataFrame, default_kwh: float = DEFAULT_LIMIT_KWH
) -> DataFrame:
    """Add the node's ``limit_kwh`` and its ``limit_source`` ('registry' or 'default') to each feed row."""
    limits = node_registry.filter(finite("max_kwh") > 0).select("node", "max_kwh")
    return join_lookup(df, limits, "node", "left", spread_by="reading_id").select(
        *df.columns,
        limit_kwh(default_kwh).alias("limit_kwh"),
        when(col("max_kwh").isNull(), "default")
        .otherwise("registry")
        .alias("limit_source"),
    )


def is_implausible() -> Column:
    """Return whether consumption or feed-in exceeds ``limit_kwh``."""
    return F.abs("kwh") > col("limit_kwh")


def find_implausible_messages(
    readings: DataFrame,
    node_registry: DataFrame,
    default_kwh: float = DEFAULT_LIMIT_KWH,
) -> DataFrame:
    """Return each message that exceeds its node's limit, with the ``direction`` ('high' or 'low')."""
    out_of_range = with_limits(
        get_valid_readings(readings), node_registry, default_kwh
    ).filter(is_implausible())
    direction = when(col("kwh") > 0, "high").otherwise("low")
    return messages(
        out_of_range, "node", "ts", "kwh", "limit_kwh", "limit_source"
    ).withColumn("direction", direction)


def explain_zero_runs(
    readings: DataFrame, fault_tickets: DataFrame, node_registry: DataFrame
) -> DataFrame:
    """Return each long zero run with its overlapping fault tickets and the resulting ``action``.

    The action is 'explained' if an actual fault overlaps. Otherwise it is 'inspect' for active customers, or 'none'.
    """
    run_key = ["node", "first_reading_id"]
    runs = checkpoint(
        find_long_zero_runs(get_valid_readings(readings)).select(
            *run_key, "first_ts", "last_ts"
        )
    )
    is_fault = ~col("cause").eqNullSafe("no_fault") & (
        col("started_at") <= coalesce("ended_at", "started_at")
    )
    faults = (
        fault_tickets.filter(is_fault)
        .select(
            "node",
            "ticket_id",
            col("started_at").alias("start"),
            col("ended_at").alias("end"),
        )
        .distinct()
    )
    ticket_ids = array_sort(collect_list("ticket_id")).alias("ticket_ids")
    matches = join_overlapping(runs, faults).groupBy(*run_key).agg(ticket_ids)
    action = when(col("ticket_ids").isNotNull(), "explained").when(
        col("customer_active"), "inspect"
    )
    runs = join_lookup(
        runs,
        node_registry.select("node", "customer_active"),
        "node",
        "left",
        "first_reading_id",
    )
    return runs.join(matches, run_key, "left").select(
        *run_key,
        "first_ts",
        "last_ts",
        coalesce("ticket_ids", array()).alias("ticket_ids"),
        action.otherwise("none").alias("action"),
    )
