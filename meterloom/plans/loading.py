"""Current and projected cold-weather branch loading, based on downstream metered load.

A branch is keyed by the bus it feeds. ``paths`` is the output of ``topology.find_paths_to_sources``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bool_or,
    col,
    count,
    covar_pop,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    transform,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from meterloom.functions.clock import hours, start_of_day
from meterloom.functions.hour_sets import HOURS_OF_DAY
from meterloom.functions.numbers import (
    at_meter_precision,
    finite,
    zero_if_null,
    peak,
    percent,
)
from meterloom.operators.lineage import checkpoint
from meterloom.operators.ordering import with_global_row_number
from meterloom.operators.spikes import is_spike, with_bands_preserving_partitioning
from meterloom.plans.areas import node_areas
from meterloom.plans.topology import get_in_service_branches
from meterloom.plans.weather import compute_daily_temperature
from meterloom.rules import HEATING_BASE_TEMP_C
from meterloom.sources.feed import get_latest_non_null_readings

KWH_PER_MVA_HOUR = 1000

# Minimum fraction of a branch's meters that must report for a day to be representative of current load.
COMPARABLE_METER_SHARE = 0.9

# Ridge penalties, expressed as variances: a slope shrinks toward zero unless its feature's variance dominates.
_HEATING_PENALTY = 1.0**2
_TREND_PENALTY = 90.0**2

# Projected loading thresholds for watching and upgrading a branch.
WATCH_PCT = 80
UPGRADE_PCT = 100

_HOUR_COLUMNS = [f"hour_{hour}" for hour in HOURS_OF_DAY]


def compute_node_day_loads(readings: DataFrame) -> DataFrame:
    """Pivot load into 24 hourly columns per node and day, excluding spikes."""
    clean_readings = (
        with_bands_preserving_partitioning(get_latest_non_null_readings(readings))
        .filter(~is_spike())
        .withColumn("hour", F.hour("ts"))
    )
    return clean_readings.groupBy("day", "node").agg(
        *(
            expr(f"sum(kwh) FILTER (WHERE hour = {hour}) AS {name}")
            for hour, name in enumerate(_HOUR_COLUMNS)
        )
    )


def compute_daily_branch_peaks(node_days: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute the peak total downstream load and the number of reporting ``meters`` per branch and day.

    Exploding the paths multiplies rows by the grid depth, so daily rows are used: 24x fewer than hourly rows.
    """
    fed_buses = paths.filter(col("hops") > 0).select(
        col("bus").alias("node"), F.slice("path", 2, col("hops")).alias("fed_buses")
    )
    branch_days = (
        node_days.join(fed_buses, "node")
        .withColumn("bus", explode("fed_buses"))
        .groupBy("bus", "day")
        .agg(
            count("*").alias("meters"), array(*map(F.sum, _HOUR_COLUMNS)).alias("loads")
        )
        .withColumn("compared", transform("loads", at_meter_precision))
        .withColumn(
            "hour", (array_position("compared", array_max("compared")) - 1).cast("int")
        )
    )
    return branch_days.select(
        "bus",
        "day",
        "meters",
        (start_of_day("day") + hours("hour")).alias("peak_hour"),
        get("loads", "hour").alias("peak_kwh"),
    )


def compute_feeder_ratings(paths: DataFrame, branches: DataFrame) -> DataFrame:
    """Return each supplied bus with the combined ``rating_mva`` of the parallel branches from its upstream bus."""
    ratings = (
        get_in_service_branches(branches.distinct())
        .groupBy("a", "b")
        .agg(
            F.sum(when(finite("rate_a") > 0, col("rate_a"))).alias("rating_mva"),
            when(bool_or(col("tap") == 1), "transformer")
            .otherwise("cable")
            .alias("asset"),
        )
    )
    return (
        paths.filter(col("hops") > 0)
        .withColumns(
            {"a": least("bus", "upstream_bus"), "b": greatest("bus", "upstream_bus")}
        )
        .join(ratings, ["a", "b"])
        .select("bus", "upstream_bus", "asset", "rating_mva")
    )


def compute_peak_loading(daily_peaks: DataFrame, feeders: DataFrame) -> DataFrame:
    """Compute each branch's peak hourly load, in kWh and as a percentage of its rating. Losses are ignored."""
    peaks = daily_peaks.groupBy("bus").agg(peak("peak_kwh", "peak_hour").alias("peak"))
    return feeders.join(peaks, "bus", "left").select(
        "bus",
        "upstream_bus",
        col("peak.ts").alias("peak_hour"),
        col("peak.kwh").alias("peak_kwh"),
        "rating_mva",
        percent("peak.kwh", KWH_PER_MVA_HOUR * col("rating_mva")).alias("loading_pct"),
    )


def project_peaks(
    daily_peaks: DataFrame,
    buses: DataFrame,
    weather_history: DataFrame,
    design_temp_c: float,
    horizon_days: int,
) -> DataFrame:
    """Project each branch's peak load at ``design_temp_c``, ``horizon_days`` after its last reading.

    Daily peaks are regressed jointly on heating degrees and time, so a cold spell is not mistaken for
    growth. Days with low meter coverage are excluded so the meter rollout does not bias the trend
    either. The projection is never below the observed peak.
    """
    areas = node_areas(buses).withColumnRenamed("node", "bus")
    peaks_with_weather = daily_peaks.join(areas, "bus", "left").join(
        compute_daily_temperature(weather_history), ["area", "day"], "left"
    )
    has_meter_coverage = col("meters") >= COMPARABLE_METER_SHARE * F.max("meters").over(
        Window.partitionBy("bus")
    )
    is_usable = has_meter_coverage & col("air_temp_c").isNotNull()
    moments = (
        peaks_with_weather.withColumns(
            {
                "load": when(is_usable, col("peak_kwh")),
                "heating": when(
                    is_usable,
                    greatest(HEATING_BASE_TEMP_C - col("air_temp_c"), lit(0.0)),
                ),
                "time": when(is_usable, unix_date("day").cast("double")),
            }
        )
        .groupBy("bus")
        .agg(
            F.max("peak_kwh").alias("peak_kwh"),
            count("load").alias("fitted_days"),
            avg("load").alias("mean_load"),
            (max(HEATING_BASE_TEMP_C - design_temp_c, 0.0) - avg("heating")).alias(
                "colder_by"
            ),
            (F.max(unix_date("day")) + horizon_days - avg("time")).alias("later_by"),
            (var_pop("heating") + _HEATING_PENALTY).alias("hh"),
            (var_pop("time") + _TREND_PENALTY).alias("tt"),
            covar_pop("heating", "time").alias("ht"),
            covar_pop("heating", "load").alias("hl"),
            covar_pop("time", "load").alias("tl"),
        )
    )
    hh, tt, ht, hl, tl = map(col, ("hh", "tt", "ht", "hl", "tl"))
    heating_slope = try_divide(hl * tt - tl * ht, hh * tt - ht * ht)
    trend_slope = try_divide(tl * hh - hl * ht, hh * tt - ht * ht)
    projected_peak = (
        col("mean_load")
        + heating_slope * col("colder_by")
        + trend_slope * col("later_by")
    )
    return moments.select(
        "bus",
        "peak_kwh",
        "fitted_days",
        heating_slope.alias("kwh_per_degree"),
        (365 * trend_slope).alias("growth_kwh_per_year"),
        greatest(projected_peak, "peak_kwh").alias("design_peak_kwh"),
    )


def rank_upgrades(projections: DataFrame, feeders: DataFrame) -> DataFrame:
    """Rank all supplied branches by projected loading, descending, and assign each an ``action``."""
    capacity = KWH_PER_MVA_HOUR * col("rating_mva")
    action = (
        when(col("peak_kwh").isNull(), "unmetered")
        .when(col("rating_mva").isNull(), "unrated")
        .when(col("loading_pct") >= UPGRADE_PCT, "upgrade_now")
        .when(col("design_loading_pct") >= UPGRADE_PCT, "plan_upgrade")
        .when(col("design_loading_pct") >= WATCH_PCT, "watch")
        .otherwise("none")
    )
    plan = checkpoint(
        feeders.join(projections, "bus", "left")
        .withColumns(
            {
                "fitted_days": zero_if_null("fitted_days"),
                "loading_pct": percent("peak_kwh", capacity),
                "design_loading_pct": percent("design_peak_kwh", capacity),
            }
        )
        .withColumn("action", action)
    )
    # Branches in series carry the same load. Round so floating-point summation order cannot break the tie.
    sort_keys = (
        F.round(name, 6).desc_nulls_last()
        for name in ("design_loading_pct", "peak_kwh")
    )
    return with_global_row_number(plan, *sort_keys, "bus").select(
        col("position").alias("priority"), *plan.columns
    )
