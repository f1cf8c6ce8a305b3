"""Consumption by grid area, for capacity planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    grouping,
    hour,
    lag,
    median,
    struct,
    try_divide,
    when,
)

from meterloom.functions.clock import hourly, is_weekend, start_of_month, year_month
from meterloom.functions.numbers import (
    at_meter_precision,
    is_true,
    peak,
    percent,
    approx_quantiles,
    total,
)
from meterloom.operators.joins import join_lookup
from meterloom.operators.lineage import checkpoint
from meterloom.operators.node_days import join_on_node_day, join_on_node
from meterloom.operators.spikes import compute_daily_bands, is_spike
from meterloom.sources.feed import (
    get_latest_non_null_readings,
    get_latest_readings,
    node_loads,
    get_valid_readings,
)


def node_areas(buses: DataFrame) -> DataFrame:
    """Return the ``node`` to ``area`` lookup, excluding nodes without an area."""
    return buses.filter(col("bus_area").isNotNull()).select(
        col("bus_i").alias("node"), col("bus_area").alias("area")
    )


def join_areas(series: DataFrame, buses: DataFrame) -> DataFrame:
    """Add ``area`` to a series partitioned by node and day, dropping nodes without an area."""
    return join_on_node(series, node_areas(buses))


def get_clean_area_values(readings: DataFrame, buses: DataFrame) -> DataFrame:
    """Return the latest non-null readings with their ``area``, excluding spikes. One join adds both band and area."""
    latest_readings = get_latest_non_null_readings(readings)
    daily_bands = compute_daily_bands(latest_readings).join(node_areas(buses), "node")
    return (
        join_on_node_day(latest_readings, daily_bands)
        .filter(~is_spike())
        .select("area", "day", "node", "ts", "kwh")
    )


def compute_area_loads(area_readings: DataFrame) -> DataFrame:
    """Sum ``kwh`` by area and clock ``hour``, for hours that have readings."""
    return area_readings.groupBy("area", hourly("ts").alias("hour")).agg(
        F.sum("kwh").alias("kwh")
    )


def compute_monthly_trend(readings: DataFrame, buses: DataFrame) -> DataFrame:
    """Compute each area's monthly energy drawn, excluding spikes, and its change from the previous calendar month."""
    monthly_totals = (
        get_clean_area_values(readings, buses)
        .groupBy("area", start_of_month("day").alias("month"), "node")
        .agg(F.sum(when(col("kwh") >= 0, col("kwh"))).alias("drawn_kwh"))
        .filter(col("drawn_kwh").isNotNull())
        .groupBy("area", "month")
        .agg(F.sum("drawn_kwh").alias("total_kwh"), count("*").alias("nodes"))
    )
    window = Window.partitionBy("area").orderBy("month")
    prev_month_kwh = when(
        lag("month").over(window) == add_months("month", -1),
        lag("total_kwh").over(window),
    )
    return monthly_totals.select(
        "area",
        year_month("month").alias("year_month"),
        "total_kwh",
        "nodes",
        (col("total_kwh") / col("nodes")).alias("kwh_per_node"),
        (100 * (try_divide("total_kwh", prev_month_kwh) - 1)).alias("change_pct"),
    )


def roll_up_consumption(readings: DataFrame, buses: DataFrame) -> DataFrame:
    """Roll up consumption to node, area and grid totals, each with its share of the parent level.

    Nodes without an area form a single separate group.
    """
    latest_readings = get_latest_readings(readings).filter("kwh IS NOT NULL")
    node_totals = latest_readings.groupBy("node").agg(
        F.sum("kwh").alias("kwh"), count("*").alias("values")
    )
    level = (
        when(grouping("area") == 1, "grid")
        .when(grouping("node") == 1, "area")
        .otherwise("node")
    )
    level_totals = checkpoint(
        node_totals.join(node_areas(buses), "node", "left")
        .rollup("area", "node")
        .agg(
            level.alias("level"),
            F.sum("kwh").alias("total_kwh"),
            F.sum("values").alias("readings"),
        )
    )
    # Wrap the join keys in a struct so the join is null-safe on area.
    level_key = struct("level", "area")
    parent_key = struct(
        when(col("level") == "node", "area")
        .when(col("level") == "area", "grid")
        .alias("level"),
        when(col("level") == "node", col("area")).alias("area"),
    )
    parent_totals = level_totals.filter(
        (col("level") != "node") & (at_meter_precision("total_kwh") != 0)
    ).select(level_key.alias("parent"), col("total_kwh").alias("parent_kwh"))
    return join_lookup(
        level_totals.withColumn("parent", parent_key),
        parent_totals,
        "parent",
        "left",
        "total_kwh",
    ).select(
        "level",
        "area",
        "node",
        "total_kwh",
        "readings",
        percent("total_kwh", "parent_kwh").alias("share_pct"),
    )


def compute_peak_coincidence(readings: DataFrame, buses: DataFrame) -> DataFrame:
    """Compute each area's monthly peak hour and coincidence factor (area peak / sum of individual node peaks)."""
    return (
        node_loads(get_clean_area_values(readings, buses), "area")
        .withColumns({"month": start_of_month("day"), "hour": col("hour_start")})
        .groupingSets(
            [["area", "month", "hour"], ["area", "month", "node"]],
            "area",
            "month",
            "hour",
            "node",
        )
        .agg(
            when(grouping("node") == 1, F.sum("kwh")).alias("area_kwh"),
            when(grouping("hour") == 1, F.max("kwh")).alias("node_peak_kwh"),
        )
        .groupBy("area", year_month("month").alias("year_month"))
        .agg(
            peak("area_kwh", "hour")["ts"].alias("peak_hour"),
            peak("area_kwh", "hour")["kwh"].alias("peak_kwh"),
            avg("area_kwh").alias("mean_kwh"),
            F.sum("node_peak_kwh").alias("node_peaks_kwh"),
        )
        .withColumn(
            "coincidence",
            when(
                at_meter_precision("node_peaks_kwh") > 0,
                try_divide("peak_kwh", "node_peaks_kwh"),
            ),
        )
    )


def compute_load_profile(readings: DataFrame, buses: DataFrame) -> DataFrame:
    """Compute each area's mean, median and maximum load by hour of day, separately for weekdays and weekends."""
    day_type = when(is_weekend("hour"), "weekend").otherwise("weekday")
    return (
        compute_area_loads(get_clean_area_values(readings, buses))
        .groupBy("area", day_type.alias("day_type"), hour("hour").alias("hour_of_day"))
        .agg(
            count("*").alias("days"),
            avg("kwh").alias("mean_kwh"),
            median("kwh").alias("median_kwh"),
            F.max("kwh").alias("max_kwh"),
        )
    )


def compute_prosumer_balance(
    readings: DataFrame, buses: DataFrame, node_registry: DataFrame
) -> DataFrame:
    """Compute each area's monthly energy drawn and fed in by registered prosumers, and the area's net export hours."""
    node_lookup = (
        node_areas(buses)
        .join(node_registry, "node", "left")
        .select("node", "area", "prosumer")
    )
    is_prosumer = is_true("prosumer")
    enriched_readings = join_on_node(
        get_latest_non_null_readings(readings), node_lookup
    ).withColumns(
        {
            "month": start_of_month("day"),
            "hour": hourly("ts"),
            "owner": when(is_prosumer, col("node")),
        }
    )
    hour_and_prosumer_totals = enriched_readings.groupingSets(
        [["area", "month", "hour"], ["area", "month", "owner"]],
        "area",
        "month",
        "hour",
        "owner",
    ).agg(
        total("kwh", col("kwh") > 0).alias("drawn"),
        total(-col("kwh"), col("kwh") < 0).alias("fed_in"),
    )
    is_prosumer_total = col("owner").isNotNull()
    is_export_hour = col("hour").isNotNull() & (
        at_meter_precision(col("drawn") - col("fed_in")) < 0
    )
    return (
        hour_and_prosumer_totals.groupBy(
            "area", year_month("month").alias("year_month")
        )
        .agg(
            count("owner").alias("prosumers"),
            total("drawn", is_prosumer_total).alias("drawn_kwh"),
            total("fed_in", is_prosumer_total).alias("fed_in_kwh"),
            count_if(is_export_hour).alias("export_hours"),
        )
        .filter(col("prosumers") > 0)
    )


def compute_value_quantiles(readings: DataFrame, buses: DataFrame) -> DataFrame:
    """Compute the exact min/max and approximate quantiles of individual readings per area and month."""
    return (
        join_lookup(
            get_valid_readings(readings).filter(col("kwh").isNotNull()),
            node_areas(buses),
            "node",
        )
        .groupBy("area", start_of_month("ts").alias("year_month"))
        .agg(
            count("*").alias("value_count"),
            F.min("kwh").alias("min_kwh"),
            *approx_quantiles(
                "kwh", {"p50_kwh": 0.5, "p95_kwh": 0.95, "p99_kwh": 0.99}
            ),
            F.max("kwh").alias("max_kwh"),
        )
        .withColumn("year_month", year_month("year_month"))
    )
