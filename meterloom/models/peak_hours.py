"""Week-ahead forecasts of each area's daily peak demand hour."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    date_add,
    dense_rank,
    desc,
    explode,
    hour,
    percentile,
    sequence,
    struct,
    try_divide,
    when,
)

from meterloom.functions.clock import day_of, hours, is_weekend, wall_time_literal
from meterloom.functions.numbers import total
from meterloom.operators.lineage import checkpoint
from meterloom.plans.areas import compute_area_loads, join_areas
from meterloom.sources.feed import get_latest_non_null_readings

HORIZON_DAYS = 7
MIN_HISTORY_DAYS = 14

# An area's mix of meters changes as they are rolled out, so a day's weight halves with each week of age.
HALF_LIFE_DAYS = 7
_MAX_RECENCY_WEIGHT = 1000


def _estimate_typical_peak_hours(history: DataFrame) -> DataFrame:
    """Estimate the typical weekday and weekend peak hour for each area with enough history.

    Loads are normalised per day and aggregated with weighted medians, so the result is robust to weather,
    spikes and outages.
    """
    day_window = Window.partitionBy("area", "day")
    relative_loads = (
        history.withColumn(
            "age", dense_rank().over(Window.partitionBy("area").orderBy(desc("day")))
        )
        .withColumn("days", F.max("age").over(Window.partitionBy("area")))
        .filter(col("days") >= MIN_HISTORY_DAYS)
        .withColumn("relative", try_divide("kwh", avg(F.abs("kwh")).over(day_window)))
    )
    weight = ceil(_MAX_RECENCY_WEIGHT * F.pow(0.5, col("age") / HALF_LIFE_DAYS))
    profile = relative_loads.groupBy(
        "area", is_weekend("day").alias("weekend"), "hour_of_day"
    ).agg(F.round(percentile("relative", 0.5, weight), 9).alias("typical"))
    candidate = struct("typical", "hour_of_day")
    return profile.groupBy("area").agg(
        F.max(when(~col("weekend"), candidate))["hour_of_day"].alias("weekday_hour"),
        F.max(when(col("weekend"), candidate))["hour_of_day"].alias("weekend_hour"),
    )


def forecast_peak_hours(
    readings: DataFrame, buses: DataFrame, start_date: date | str
) -> DataFrame:
    """Predict each area's daily peak hour for the week from ``start_date``, using only earlier readings.

    ``captured`` is the load in the predicted hour as a fraction of the day's actual peak.
    """
    start = wall_time_literal(start_date)
    area_readings = join_areas(
        get_latest_non_null_readings(
            readings.filter(col("ts") < start + hours(24 * HORIZON_DAYS))
        ),
        buses,
    )
    loads = checkpoint(
        compute_area_loads(area_readings).select(
            "area",
            day_of("hour").alias("day"),
            hour("hour").alias("hour_of_day"),
            "kwh",
        )
    )
    day_type_hour = when(is_weekend("day"), col("weekend_hour")).otherwise(
        col("weekday_hour")
    )
    predicted_load = total("kwh", col("hour_of_day") == col("predicted_hour"))
    return (
        _estimate_typical_peak_hours(loads.filter(col("day") < day_of(start)))
        .withColumn(
            "day",
            explode(sequence(day_of(start), date_add(day_of(start), HORIZON_DAYS - 1))),
        )
        .withColumn(
            "predicted_hour", coalesce(day_type_hour, "weekday_hour", "weekend_hour")
        )
        .join(loads.filter(col("day") >= day_of(start)), ["area", "day"], "left")
        .groupBy("area", "day", "predicted_hour")
        .agg(
            F.max("kwh").alias("actual_peak_kwh"),
            when(F.max("kwh") > 0, try_divide(predicted_load, F.max("kwh"))).alias(
                "captured"
            ),
        )
    )
