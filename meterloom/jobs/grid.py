"""Jobs that join the meter feed with grid area, control system and weather data."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.plans import areas, operations, weather
from meterloom.rules import LOCAL_ZONE
from meterloom.sources.forecasts import parse_forecasts
from meterloom.sources.store import Store
from meterloom.sources.tables import read_table, read_tables


def readings_to_utc(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Convert the feed's local timestamps to UTC, flagging ambiguous and nonexistent times at DST transitions."""
    return operations.convert_messages_to_utc(
        read_table(spark, data_dir, "readings"), zone
    )


def readings_with_grid_state(
    spark: SparkSession, data_dir: str, max_age_hours: int = 24
) -> DataFrame:
    """As-of join each current reading to the latest control system state for its bus."""
    return operations.with_grid_state(
        *read_tables(spark, data_dir, "readings", "grid_states"), max_age_hours
    )


def spike_delivery_trace(
    spark: SparkSession, data_dir: str, max_age_hours: int = 24
) -> DataFrame:
    """Compute spike rates by delivery type and grid state, to trace spikes to data transfer or the control system."""
    tables = read_tables(spark, data_dir, "readings", "grid_states", "buses")
    return operations.compute_spike_rates_by_delivery(*tables, max_age_hours)


def voltage_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a bus was outside its allowed voltage band, with each day's metered load."""
    return operations.find_voltage_violations(
        *read_tables(spark, data_dir, "grid_states", "buses", "readings")
    )


def area_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outage windows in which many of an area's nodes were down at once, and list the affected nodes."""
    return operations.find_outage_windows(
        *read_tables(spark, data_dir, "readings", "buses")
    )


def prosumer_feed_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute registered prosumers' consumption and feed-in per area and month, plus the area's net export hours."""
    return areas.compute_prosumer_balance(
        *read_tables(spark, data_dir, "readings", "buses", "node_registry")
    )


def area_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month consumption trend per grid area from cleaned readings."""
    return areas.compute_monthly_trend(
        *read_tables(spark, data_dir, "readings", "buses")
    )


def area_node_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up consumption to node, area and grid level, with each row's share of its parent total."""
    return areas.roll_up_consumption(*read_tables(spark, data_dir, "readings", "buses"))


def area_peak_coincidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's monthly peak hour and coincidence factor, for sizing transformers."""
    return areas.compute_peak_coincidence(
        *read_tables(spark, data_dir, "readings", "buses")
    )


def area_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's typical daily load profile for weekdays and weekends."""
    return areas.compute_load_profile(
        *read_tables(spark, data_dir, "readings", "buses")
    )


def area_load_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of reading values per area and month, for setting plausibility thresholds."""
    return areas.compute_value_quantiles(
        *read_tables(spark, data_dir, "readings", "buses")
    )


def weather_consumption_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each area's hourly consumption with the weather for the same local hour, and write the result."""
    joined = weather.join_consumption_with_weather(
        *read_tables(spark, data_dir, "readings", "buses", "weather_history")
    )
    return Store(spark, out_dir).write("weather_consumption_hourly", joined)


def forecast_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each area's latest forecast, whose later steps are six-hourly, to an hourly series in local time."""
    return weather.build_hourly_forecast(
        parse_forecasts(read_table(spark, data_dir, "weather_payloads"))
    )


def temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of consumption on outdoor temperature for each node."""
    return weather.fit_temperature_response(
        *read_tables(spark, data_dir, "readings", "buses", "weather_history")
    )
