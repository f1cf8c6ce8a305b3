"""Weather observations and forecasts, aligned with consumption in local time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    explode,
    floor,
    lead,
    sequence,
    size,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from meterloom.functions.clock import (
    day_of,
    hour_start,
    hours,
    hours_between,
    utc_to_local,
)
from meterloom.functions.numbers import finite, total
from meterloom.operators.ordering import top_n_per_group
from meterloom.plans.areas import get_clean_area_values, join_areas
from meterloom.sources.feed import current_readings, node_loads
from meterloom.sources.forecasts import MEASURES, explode_forecast_entries

MIN_REGRESSION_DAYS = 14


def clean_observations(weather_history: DataFrame, *measures: str) -> DataFrame:
    """Deduplicate observations and add ``time_local``. NaN and infinite measures become null."""
    deduplicated = weather_history.select(
        "area", "time_utc", *(finite(name).alias(name) for name in measures)
    ).distinct()
    return deduplicated.withColumn("time_local", utc_to_local("time_utc"))


def compute_hourly_weather(weather_history: DataFrame, *measures: str) -> DataFrame:
    """Average each measure per area and local ``hour_start``. The hour repeated when DST ends has two observations."""
    return (
        clean_observations(weather_history, *measures)
        .groupBy("area", hour_start("time_local").alias("hour_start"))
        .agg(*(avg(name).alias(name) for name in measures))
    )


def compute_daily_temperature(weather_history: DataFrame) -> DataFrame:
    """Average ``air_temp_c`` per area and local ``day``, omitting days with no temperature."""
    return (
        clean_observations(weather_history, "air_temp_c")
        .filter(col("air_temp_c").isNotNull())
        .groupBy("area", day_of("time_local").alias("day"))
        .agg(avg("air_temp_c").alias("air_temp_c"))
    )


def join_consumption_with_weather(
    readings: DataFrame, buses: DataFrame, weather_history: DataFrame
) -> DataFrame:
    """Left join hourly weather onto each area's hourly consumption. The join never adds or removes rows."""
    consumption = (
        join_areas(node_loads(current_readings(readings)), buses)
        .groupBy("area", "hour_start")
        .agg(total("kwh").alias("total_kwh"), count("*").alias("nodes"))
    )
    return consumption.join(
        compute_hourly_weather(weather_history, *MEASURES),
        ["area", "hour_start"],
        "left",
    )


def build_hourly_forecast(forecasts: DataFrame) -> DataFrame:
    """Resample each area's latest valid forecast to hourly rows, forward-filling between entries."""
    valid_forecasts = forecasts.filter(col("problem").isNull() & (size("entries") > 0))
    latest_forecasts = top_n_per_group(
        valid_forecasts, ["area"], [desc("fetched_at"), desc("payload_id")]
    )
    # Each window partition contains one response. If two entries share a timestamp, the first produces no rows.
    window = Window.partitionBy("area").orderBy("time_utc", "position")
    entries = explode_forecast_entries(latest_forecasts).withColumns(
        {
            "origin": F.min("time_utc").over(window),
            "next_time": lead("time_utc").over(window),
        }
    )
    offset_hours = hours_between("origin", "time_utc")
    first_step = ceil(offset_hours)
    last_step = coalesce(
        ceil(hours_between("origin", "next_time")) - 1, floor(offset_hours)
    )
    time_utc = col("origin") + hours("step")
    return (
        entries.filter(first_step <= last_step)
        .withColumn("step", explode(sequence(first_step, last_step)))
        .select(
            "area",
            time_utc.alias("time_utc"),
            utc_to_local(time_utc).alias("time_local"),
            "payload_id",
            col("time_utc").alias("source_time_utc"),
            *MEASURES,
        )
    )


def _has_variance(col_name: str) -> Column:
    """Return an aggregate that checks whether a column of means varies by more than floating-point error."""
    return F.max(col_name) - F.min(col_name) > 1e-12 * F.max(F.abs(col_name))


def fit_temperature_response(
    readings: DataFrame, buses: DataFrame, weather_history: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of each node's daily mean kWh on its area's daily mean temperature."""
    node_days = (
        get_clean_area_values(readings, buses)
        .groupBy("area", "day", "node")
        .agg(avg("kwh").alias("kwh"))
    )
    covariance = covar_pop("kwh", "air_temp_c")
    slope = when(
        _has_variance("kwh"), try_divide(covariance, var_pop("air_temp_c"))
    ).otherwise(0.0)
    correlation = try_divide(covariance, stddev_pop("kwh") * stddev_pop("air_temp_c"))
    return (
        node_days.join(compute_daily_temperature(weather_history), ["area", "day"])
        .groupBy("node")
        .agg(
            count("*").alias("days"),
            slope.alias("slope"),
            (avg("kwh") - slope * avg("air_temp_c")).alias("intercept"),
            when(_has_variance("kwh"), correlation).alias("correlation"),
            _has_variance("air_temp_c").alias("temperature_varies"),
        )
        .filter((col("days") >= MIN_REGRESSION_DAYS) & col("temperature_varies"))
        .drop("temperature_varies")
    )
