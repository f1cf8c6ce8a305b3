"""Correlate the meter feed with control system data: UTC alignment, grid state, voltage and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    isnull,
    lead,
    sequence,
    struct,
    when,
)

from meterloom.functions import hour_sets
from meterloom.functions.clock import (
    day_of,
    days_spanned,
    hours,
    local_to_utc,
    start_of_day,
    utc_to_local,
)
from meterloom.functions.numbers import finite
from meterloom.operators.joins import join_lookup, prefilter_by_keys
from meterloom.operators.lineage import checkpoint, stage
from meterloom.operators.node_days import NODE_DAY_KEYS, with_day
from meterloom.operators.spikes import is_spike, compute_node_bands
from meterloom.operators.time_joins import join_as_of
from meterloom.plans.anomalies import duplicate_type, with_spike_rates
from meterloom.plans.areas import node_areas
from meterloom.rules import DUE_HOURS, LOCAL_ZONE
from meterloom.sources.feed import (
    messages,
    latest_message_agg,
    get_latest_readings,
    get_valid_readings,
)

# An area has an outage in an hour if at least this many nodes, and this fraction of in-service nodes, are down.
OUTAGE_MIN_NODES = 3
OUTAGE_MIN_SHARE = 0.5
OUTAGE_MIN_HOURS = 2


def convert_messages_to_utc(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add a UTC timestamp to each message and flag local times that DST makes ambiguous or nonexistent."""
    clock_case = (
        when(utc_to_local("ts_utc", zone) != col("ts"), "nonexistent")
        .when(utc_to_local(col("ts_utc") + hours(1), zone) == col("ts"), "ambiguous")
        .otherwise("normal")
    )
    return (
        messages(get_valid_readings(readings), "node", "ts", "kwh")
        .withColumn("ts_utc", local_to_utc("ts", zone))
        .select(
            "reading_id", "node", "ts", "ts_utc", "kwh", clock_case.alias("clock_case")
        )
    )


def _with_latest_state(
    series: DataFrame, grid_states: DataFrame, max_age_hours: int
) -> DataFrame:
    states = (
        grid_states.dropna(subset=["bus", "event_time"])
        .groupBy(col("event_time").alias("start"), col("bus").alias("node"))
        .agg(
            F.max(
                struct(
                    "event_id",
                    "event_time",
                    finite("voltage_pu").alias("voltage_pu"),
                    "energized",
                )
            ).alias("state")
        )
        .withColumn("end", col("start") + hours(max_age_hours))
    )
    return join_as_of(series, states, "state")


def with_grid_state(
    readings: DataFrame, grid_states: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """As-of join each current reading to the latest event for its bus within ``max_age_hours``."""
    enriched = _with_latest_state(
        get_latest_readings(readings), grid_states, max_age_hours
    )
    return enriched.select("node", "ts", "kwh", "state.*")


def _get_voltage_limits(buses: DataFrame, key_column: str) -> DataFrame:
    return buses.select(
        col("bus_i").alias(key_column),
        finite("vmin").alias("vmin"),
        finite("vmax").alias("vmax"),
    )


def compute_spike_rates_by_delivery(
    readings: DataFrame,
    grid_states: DataFrame,
    buses: DataFrame,
    max_age_hours: int = 24,
) -> DataFrame:
    """Compute spikes per 1,000 current values by delivery type and grid state, and compare to the overall rate."""
    latest_message = latest_message_agg()
    timeliness = (
        when(latest_message["received_at"] < col("ts"), "early")
        .when(latest_message["received_at"] > col("ts") + hours(DUE_HOURS), "late")
        .otherwise("on_time")
    )
    latest_values = (
        get_valid_readings(readings)
        .groupBy("ts", "node")
        .agg(
            latest_message["kwh"].alias("kwh"),
            coalesce(duplicate_type(), timeliness).alias("delivery"),
        )
        .filter("kwh IS NOT NULL")
    )
    enriched = _with_latest_state(latest_values, grid_states, max_age_hours)
    enriched = stage(
        enriched.select(*latest_values.columns, "state.energized", "state.voltage_pu")
    )
    grid_state = (
        when(isnull("energized"), "unknown")
        .when(~col("energized"), "de_energized")
        .when(expr("voltage_pu < vmin OR voltage_pu > vmax"), "out_of_band")
        .otherwise("energized")
    )
    node_limits = compute_node_bands(enriched).join(
        _get_voltage_limits(buses, "node"), "node", "left"
    )
    return with_spike_rates(
        join_lookup(enriched, node_limits, "node")
        .groupBy("delivery", grid_state.alias("grid_state"))
        .agg(
            count_distinct("node").alias("nodes"),
            count("*").alias("value_count"),
            count_if(is_spike()).alias("spikes"),
        )
    )


def find_voltage_violations(
    grid_states: DataFrame, buses: DataFrame, readings: DataFrame
) -> DataFrame:
    """Find the days on which an energized bus violated its voltage limits, and add each day's metered energy."""
    events = (
        grid_states.filter(
            col("energized")
            & col("event_time").isNotNull()
            & finite("voltage_pu").isNotNull()
        )
        .select("event_id", "bus", day_of("event_time").alias("day"), "voltage_pu")
        .distinct()
    )
    violation_days = stage(
        join_lookup(
            events, _get_voltage_limits(buses, "bus"), "bus", spread_by="event_id"
        )
        .groupBy("bus", "day")
        .agg(
            count("*").alias("events"),
            count_if(col("voltage_pu") < col("vmin")).alias("low_events"),
            count_if(col("voltage_pu") > col("vmax")).alias("high_events"),
            F.min("voltage_pu").alias("min_voltage_pu"),
            F.max("voltage_pu").alias("max_voltage_pu"),
        )
        .filter(col("low_events") + col("high_events") > 0)
    )
    candidate_readings = prefilter_by_keys(
        with_day(readings),
        violation_days.withColumnRenamed("bus", "node"),
        *NODE_DAY_KEYS
    )
    daily_energy = (
        get_latest_readings(candidate_readings)
        .groupBy("day", col("node").alias("bus"))
        .agg(F.sum("kwh").alias("day_kwh"))
    )
    return violation_days.join(daily_energy, ["bus", "day"], "left")


def compute_daily_service_status(readings: DataFrame, buses: DataFrame) -> DataFrame:
    """Compute daily ``in_service`` and ``down`` hour bitmasks for each node that has an area.

    A node is in service from its first reading to its last. It is down in any hour without a non-zero
    value, including hours with no readings.
    """
    reported_days = (
        with_day(get_valid_readings(readings))
        .groupBy(*NODE_DAY_KEYS)
        .agg(
            hour_sets.collect_hours("ts", col("kwh") != 0).alias("live"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    # Fill date gaps by expanding each reported day to cover the missing days that follow it.
    node_window = Window.partitionBy("node")
    fill_until = coalesce(
        date_sub(lead("day").over(node_window.orderBy("day")), 1), "day"
    )
    service_bounds = {
        "first_ts": F.min("first_ts").over(node_window),
        "last_ts": F.max("last_ts").over(node_window),
    }
    return (
        reported_days.withColumns(
            {"reported_on": col("day"), "until": fill_until, **service_bounds}
        )
        .join(node_areas(buses), "node")
        .withColumn("day", explode(sequence("reported_on", "until")))
        .withColumn("in_service", hour_sets.hours_spanned("day", "first_ts", "last_ts"))
        .withColumn(
            "down",
            hour_sets.hour_set_difference(
                "in_service", expr("if(day = reported_on, live, 0)")
            ),
        )
        .select("area", "node", "day", "in_service", "down")
    )


def compute_area_availability(node_days: DataFrame) -> DataFrame:
    """Count the ``in_service`` and ``down`` nodes per area and ``hour``."""
    # Most nodes in an area share the same daily bitmasks, so pre-aggregating leaves few rows to explode.
    patterns = node_days.groupBy("area", "day", "in_service", "down").agg(
        count("*").alias("nodes")
    )
    return (
        patterns.withColumn("hour_of_day", explode(hour_sets.members("in_service")))
        .groupBy("area", (start_of_day("day") + hours("hour_of_day")).alias("hour"))
        .agg(
            F.sum("nodes").alias("in_service"),
            F.sum(
                col("nodes") * hour_sets.contains_hour("down", col("hour_of_day"))
            ).alias("down"),
        )
    )


def find_outage_windows(readings: DataFrame, buses: DataFrame) -> DataFrame:
    """Find runs of consecutive outage hours per area, and list the nodes that are down for the entire run."""
    node_days = stage(compute_daily_service_status(readings, buses))
    row_number = F.row_number().over(Window.partitionBy("area").orderBy("hour"))
    outages = checkpoint(
        compute_area_availability(node_days)
        .filter(
            (col("down") >= OUTAGE_MIN_NODES)
            & (col("down") >= OUTAGE_MIN_SHARE * col("in_service"))
        )
        .withColumn("stretch", col("hour") - hours(row_number))
        .groupBy("area", "stretch")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").alias("hours"),
        )
        .filter(col("hours") >= OUTAGE_MIN_HOURS)
    )
    outage_mask = hour_sets.hours_spanned("day", "first_hour", "last_hour")
    nodes_down = (
        outages.withColumn("day", explode(days_spanned("first_hour", "last_hour")))
        .join(node_days.filter(col("down") != 0), ["area", "day"])
        .groupBy("area", "first_hour", "hours", "node")
        .agg(F.sum(bit_count(outage_mask.bitwiseAND(col("down")))).alias("hours_down"))
        .filter(col("hours_down") == col("hours"))
        .groupBy("area", "first_hour")
        .agg(array_sort(collect_list("node")).alias("nodes_down"))
    )
    return outages.join(nodes_down, ["area", "first_hour"], "left").select(
        "area",
        "first_hour",
        "last_hour",
        "hours",
        coalesce("nodes_down", array()).alias("nodes_down"),
    )
