"""Hourly settlement series for the regulator: one quality-flagged value per metering point and UTC hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    lit,
    replace,
    when,
)

from meterloom.functions.clock import (
    hourly,
    local_to_utc,
    start_of_day,
    format_minute,
    utc_to_local,
    year_month,
)
from meterloom.functions.numbers import is_true, total
from meterloom.operators.interpolation import fill_hourly_gaps
from meterloom.operators.joins import prefilter_by_keys
from meterloom.operators.node_days import NODE_DAY_KEYS, partition_by_node
from meterloom.plans.anomalies import limit_kwh
from meterloom.plans.areas import node_areas
from meterloom.plans.validation import flag_readings
from meterloom.rules import SHORT_GAP_HOURS
from meterloom.sources.feed import current_readings, get_valid_readings

# Maps each quality level to its code in the submission files.
QUALITY_CODES = {"measured": "M", "estimated": "E", "missing": "X"}

_ENERGY_TYPE = "decimal(24,3)"
_DIRECTIONS = ("drawn_kwh", "fed_in_kwh")


def metering_points(node_registry: DataFrame, buses: DataFrame) -> DataFrame:
    """Return the nodes eligible for submission: those that are registered and belong to a grid area."""
    points = node_registry.join(node_areas(buses), "node")
    return points.select(
        "node", "area", "prosumer", "commissioned_on", limit_kwh().alias("limit_kwh")
    )


def withheld_nodes(
    readings: DataFrame, node_registry: DataFrame, buses: DataFrame
) -> DataFrame:
    """Return the nodes that have readings but are not metering points, with row counts and the exclusion reason."""
    registered = node_registry.select("node", lit(True).alias("registered"))
    reason = when(col("registered"), "no_grid_area").otherwise("unregistered")
    return (
        get_valid_readings(readings)
        .groupBy("node")
        .agg(count("*").alias("rows"))
        .join(metering_points(node_registry, buses), "node", "left_anti")
        .join(registered, "node", "left")
        .select("node", "rows", reason.alias("reason"))
    )


def _aggregate_by_utc_hour(readings: DataFrame) -> DataFrame:
    """Aggregate imported energy, exported energy and quality flags per node and UTC hour."""
    current = current_readings(readings, without=["received_at", "reading_id"])
    flagged = flag_readings(current).withColumn("ts_utc", local_to_utc("ts"))
    # Local times in the spring DST gap map to the same UTC hour as the next local hour and would double-count it.
    is_valid_time = utc_to_local("ts_utc") == col("ts")
    kwh = col("kwh")
    quality_flags = {
        name: col("flag") == name for name in ("negative", "no_value", "zero_run")
    }
    quality_flags["spike"] = col("is_spike")
    partial_aggregates = flagged.groupBy(
        *NODE_DAY_KEYS, hourly("ts_utc").alias("hour_start")
    ).agg(
        F.sum(when(is_valid_time, kwh)).alias("kwh"),
        total(kwh, is_valid_time & (kwh > 0)).alias("drawn_kwh"),
        total(-kwh, is_valid_time & (kwh < 0)).alias("fed_in_kwh"),
        F.max(when(is_valid_time, F.abs(kwh))).alias("largest_kwh"),
        bool_or(~is_valid_time).alias("has_skipped_time"),
        *(
            bool_or(is_valid_time & flag).alias(name)
            for name, flag in quality_flags.items()
        ),
    )
    # Merge the partial aggregates: with historical time zone offsets, a UTC hour can span two local days.
    agg_funcs = dict.fromkeys(("kwh", *_DIRECTIONS), F.sum) | {"largest_kwh": F.max}
    agg_funcs |= dict.fromkeys(("has_skipped_time", *quality_flags), bool_or)
    utc_hours = partition_by_node(partial_aggregates).groupBy("node", "hour_start")
    return utc_hours.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def build_settlement_series(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Build one row per metering point and UTC hour, from the point's first reading to its last.

    An hour is 'measured' unless one of its readings is negative for a non-prosumer, has no value, exceeds the
    node's limit or is a spike. Rejected hours and hours without readings are 'estimated' by linear interpolation
    in short gaps and 'missing' in long ones, with the reason in ``remark``. For measured hours, ``remark`` flags a
    pre-commissioning trial, a zero run or a reading dropped because it fell in the spring DST gap.
    The local hour repeated at the autumn DST change has only one current reading, so its second occurrence is a gap.
    """
    rejection_reason = (
        when(col("negative") & ~is_true("prosumer"), "negative")
        .when(col("no_value"), "no_value")
        .when(col("largest_kwh") > col("limit_kwh"), "implausible")
        .when(col("spike"), "spike")
    )
    measured_remark = (
        when(utc_to_local("hour_start") < start_of_day("commissioned_on"), "trial")
        .when(col("has_skipped_time"), "clock_change")
        .when(col("zero_run"), "zero_run")
    )
    # At hourly grain every node has few rows, so the joins and gap filling can reuse one partitioning by node.
    hourly_readings = _aggregate_by_utc_hour(
        prefilter_by_keys(readings, points, "node")
    ).join(points, "node")
    hourly_readings = hourly_readings.withColumns(
        {
            "kwh": when(rejection_reason.isNull(), col("kwh")),
            "remark": coalesce(rejection_reason, measured_remark),
        }
    )
    series = fill_hourly_gaps(hourly_readings, SHORT_GAP_HOURS, "remark", *_DIRECTIONS)

    origin = col("origin")
    local_start = utc_to_local("hour_start")
    quality = (
        when(origin == "measured", "measured")
        .when(origin == "interpolated", "estimated")
        .otherwise("missing")
    )
    gap_reason = (
        when(origin == "measured", None)
        .when(local_to_utc(local_start) != col("hour_start"), "clock_change")
        .when(local_start < start_of_day("commissioned_on"), "deployment_gap")
        .when(origin == "interpolated", "transmission_error")
        .otherwise("meter_fault")
    )
    return series.join(points, "node").select(
        "area",
        "node",
        col("hour_start").alias("start_utc"),
        year_month(local_start).alias("year_month"),
        *(
            when(origin == "measured", col(name))
            .when(net_kwh <= 0, 0.0)
            .otherwise(net_kwh)
            .alias(name)
            for name, net_kwh in zip(_DIRECTIONS, (col("kwh"), -col("kwh")))
        ),
        quality.alias("quality"),
        coalesce("remark", gap_reason).alias("remark"),
    )


def _format_decimal_comma(energy: Column) -> Column:
    return replace(energy.cast("string"), lit("."), lit(","))


def format_delivery_records(series: DataFrame) -> DataFrame:
    """Format the settlement series as text fields for the submission files."""
    codes = create_map(*(lit(text) for pair in QUALITY_CODES.items() for text in pair))
    return series.select(
        "year_month",
        col("area").alias("grid_area"),
        col("node").alias("metering_point"),
        concat(replace(format_minute("start_utc"), lit(" "), lit("T")), lit("Z")).alias(
            "start"
        ),
        lit("PT1H").alias("resolution"),
        *(
            _format_decimal_comma(col(name).try_cast(_ENERGY_TYPE)).alias(name)
            for name in _DIRECTIONS
        ),
        codes[col("quality")].alias("quality"),
        "remark",
    )


def control_totals(series: DataFrame) -> DataFrame:
    """Compute exact control totals per month and area so recipients can reconcile the submission files."""
    return series.groupBy("year_month", col("area").alias("grid_area")).agg(
        count_distinct("node").alias("metering_points"),
        *(
            count_if(col("quality") == quality).alias(f"{quality}_hours")
            for quality in QUALITY_CODES
        ),
        *(
            _format_decimal_comma(F.sum(col(name).try_cast(_ENERGY_TYPE))).alias(name)
            for name in _DIRECTIONS
        ),
    )
