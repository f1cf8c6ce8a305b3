"""Week-ahead hourly load forecasts, using one small regression per node.

Spark aggregates the feed by hour and joins the weather data. A task then receives at most one row per hour of
a node's history, regardless of how often that node reports.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    hour,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from meterloom.functions.clock import (
    hourly,
    hours,
    is_weekend,
    wall_time_literal,
    whole_hours_between,
)
from meterloom.operators.joins import join_lookup, union_tables
from meterloom.operators.lineage import stage
from meterloom.operators.spikes import band_aggregates, is_spike
from meterloom.plans.areas import node_areas
from meterloom.plans.weather import compute_hourly_weather
from meterloom.rules import HEATING_BASE_TEMP_C
from meterloom.sources.feed import get_valid_readings

HORIZON_HOURS = 7 * 24
MIN_HISTORY_HOURS = 14 * 24


def _fit_each_node(timeline: DataFrame) -> DataFrame:
    """Fit a model on each node's historical ``clean_kwh`` and predict ``forecast_kwh`` for each ``step`` >= 0.

    The model is a daily profile, shifted and scaled by weekend, heating demand and sunshine effects. It
    minimises absolute error, so that faults missed during cleaning carry little weight.
    """

    def fit_predict(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("step", ignore_index=True)
        is_observed = pdf.clean_kwh.notna().to_numpy()
        is_future = (pdf.step >= 0).to_numpy()
        result = pdf.loc[is_future, ["node", "step"]]
        if not is_observed.any():
            return result.assign(forecast_kwh=0.0)
        scale = pdf.clean_kwh.abs().median()
        load = pdf.clean_kwh / scale
        profile = (
            load.abs().groupby(pdf.hour).transform("median").fillna(1.0).to_numpy()
        )
        weather = pdf[["heating", "clear_sky"]].interpolate(
            limit=6, limit_area="inside"
        )
        heating, clear_sky = (
            (weather - weather[is_observed].mean()).fillna(0.0).to_numpy().T
        )
        sunshine = clear_sky * np.clip(
            np.cos((pdf.hour.to_numpy() - 12.5) * np.pi / 10), 0, None
        )
        weekend = pdf.weekend.to_numpy(dtype=float)
        effects = [
            weekend,
            weekend * profile,
            heating * profile,
            heating * profile * weekend,
            sunshine,
        ]
        features = np.column_stack([np.ones(len(pdf)), np.eye(24)[pdf.hour], *effects])

        x = features[is_observed]
        y = load.to_numpy()[is_observed]
        residuals = y - np.median(y)
        for _ in range(6):
            weighted = x.T / np.maximum(np.abs(residuals), 0.05)
            coefficients = np.linalg.solve(
                weighted @ x + 0.1 * np.eye(x.shape[1]), weighted @ y
            )
            residuals = y - x @ coefficients
        return result.assign(forecast_kwh=scale * (features[is_future] @ coefficients))

    return timeline.groupBy("node").applyInPandas(
        fit_predict, "node string, step bigint, forecast_kwh double"
    )


def forecast_node_loads(
    readings: DataFrame,
    buses: DataFrame,
    weather_history: DataFrame,
    start_date: date | str,
) -> DataFrame:
    """Forecast the week from ``start_date`` for every node with enough history.

    ``actual_kwh`` is the measured load, if any, and ``baseline_kwh`` is the node's historical mean for
    that hour of day. Readings on or after ``start_date`` are excluded from training.
    """
    start = wall_time_literal(start_date)
    loads = stage(
        get_valid_readings(readings)
        .where(col("kwh").isNotNull() & (col("ts") < start + hours(HORIZON_HOURS)))
        .groupBy("node", hourly("ts").alias("hour_start"))
        .agg(avg("kwh").alias("kwh"))
    )
    history = loads.where(col("hour_start") < start)
    node_stats = stage(
        history.groupBy("node")
        .agg(count("*").alias("hours"), *band_aggregates())
        .where(col("hours") >= MIN_HISTORY_HOURS)
        .join(node_areas(buses), "node", "left")
    )

    # Null out spikes and zeros (outages or dead meters), as neither reflects real demand.
    clean_history = join_lookup(
        history, node_stats, "node", spread_by="hour_start"
    ).select(
        "node",
        "area",
        "hour_start",
        when(~is_spike() & (col("kwh") != 0), col("kwh")).alias("clean_kwh"),
    )
    future = node_stats.withColumn(
        "step", explode(sequence(lit(0), lit(HORIZON_HOURS - 1)))
    ).select("node", "area", (start + hours("step")).alias("hour_start"))
    heating_degrees = HEATING_BASE_TEMP_C - col("air_temp_c")
    timeline = (
        union_tables(clean_history, future)
        .join(
            compute_hourly_weather(weather_history, "air_temp_c", "cloud_cover_pct"),
            ["area", "hour_start"],
            "left",
        )
        .select(
            "node",
            whole_hours_between(start, "hour_start").alias("step"),
            hour("hour_start").alias("hour"),
            is_weekend("hour_start").alias("weekend"),
            when(heating_degrees < 0, 0.0)
            .otherwise(heating_degrees / 10)
            .alias("heating"),
            (1 - col("cloud_cover_pct") / 100).alias("clear_sky"),
            "clean_kwh",
        )
    )

    baselines = history.groupBy("node", hour("hour_start").alias("hour")).agg(
        avg("kwh").alias("hour_mean")
    )
    return (
        _fit_each_node(timeline)
        .withColumn("hour_start", start + hours("step"))
        .withColumn("hour", hour("hour_start"))
        .join(node_stats, "node")
        .join(baselines, ["node", "hour"], "left")
        .join(loads.where(col("hour_start") >= start), ["node", "hour_start"], "left")
        .select(
            "node",
            "hour_start",
            "forecast_kwh",
            col("kwh").alias("actual_kwh"),
            coalesce("hour_mean", "node_mean").alias("baseline_kwh"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the forecast and baseline MAE, and the median per-node forecast-to-baseline error ratio."""
    node_errors = forecasts.groupBy("node").agg(
        count("actual_kwh").alias("hours"),
        F.sum(F.abs(col("forecast_kwh") - col("actual_kwh"))).alias("error"),
        F.sum(F.abs(col("baseline_kwh") - col("actual_kwh"))).alias("baseline_error"),
    )
    return node_errors.agg(
        count("error").alias("nodes"),
        try_divide(F.sum("error"), F.sum("hours")).alias("mean_error_kwh"),
        try_divide(F.sum("baseline_error"), F.sum("hours")).alias(
            "baseline_mean_error_kwh"
        ),
        percentile_approx(try_divide("error", "baseline_error"), 0.5).alias(
            "median_error_ratio"
        ),
    )
