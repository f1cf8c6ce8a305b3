"""Weather forecast responses: nested JSON with one entry per forecast time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    to_json,
    when,
    xxhash64,
)

from meterloom.functions.columns import with_pushdown_barrier
from meterloom.functions.numbers import finite
from meterloom.functions.text import parse_utc_time
from meterloom.operators.lineage import stage

# Maps each weather table column to its JSON key in an entry's details.
MEASURE_KEYS = {
    "air_temp_c": "air_temperature",
    "wind_speed_ms": "wind_speed",
    "relative_humidity_pct": "relative_humidity",
    "cloud_cover_pct": "cloud_area_fraction",
}
MEASURES = tuple(MEASURE_KEYS)

# Read measures as variants, so that a value of the wrong type becomes null without affecting other fields.
_DETAILS_FIELDS = ", ".join(f"{key}: variant" for key in MEASURE_KEYS.values())
_ENTRY_SCHEMA = f"struct<time: string, data: struct<instant: struct<details: struct<{_DETAILS_FIELDS}>>>>"
_RESPONSE_SCHEMA = (
    f"struct<properties: struct<timeseries: array<{_ENTRY_SCHEMA}>>, seal: variant>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _body_checksum() -> Column:
    return xxhash64("body").cast("string")


def _parse_with_checksum() -> Column:
    """Parse the body inside a two-element JSON array whose second element holds the body's checksum in ``seal``.

    ``from_json`` ignores content after the first value. Trailing content shows up as a missing or wrong checksum.
    """
    wrapped_json = concat(
        lit("["), "body", lit(',{"seal":'), _body_checksum(), lit("}]")
    )
    return from_json(wrapped_json, f"array<{_RESPONSE_SCHEMA}>", _STRICT_JSON_OPTIONS)


def _is_valid_entry(entry: Column) -> Column:
    return (
        parse_utc_time(entry["time"]).isNotNull()
        & entry["data"]["instant"]["details"].isNotNull()
    )


def parse_forecasts(weather_payloads: DataFrame) -> DataFrame:
    """Parse each response into one row with its ``entries`` and a ``problem`` that is null if it is valid."""
    rejection_reason = (
        when(col("body").isNull(), "empty")
        .when(col("entries").isNull(), "not_a_forecast")
        .when(~forall("entries", _is_valid_entry), "bad_entry")
    )
    is_single_json_value = to_json(get("parsed", 1)["seal"]) == _body_checksum()
    return (
        weather_payloads.withColumn(
            "parsed", with_pushdown_barrier(_parse_with_checksum())
        )
        .withColumn(
            "entries",
            when(is_single_json_value, get("parsed", 0)["properties"]["timeseries"]),
        )
        .select(
            "payload_id",
            "area",
            "fetched_at",
            "entries",
            rejection_reason.alias("problem"),
        )
    )


def stage_forecasts(weather_payloads: DataFrame) -> DataFrame:
    """Stage the result of ``parse_forecasts`` so that a job can reuse it without parsing again."""
    return stage(parse_forecasts(weather_payloads))


def bad_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the parsed responses that failed validation and therefore produce no forecast rows."""
    return forecasts.filter(col("problem").isNotNull()).drop("entries")


def explode_forecast_entries(forecasts: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten valid responses to one row per entry. ``position`` is the entry's 1-based index in its response."""
    entries = forecasts.filter(col("problem").isNull()).select(
        "payload_id", "area", *extra_cols, posexplode("entries").alias("index", "entry")
    )
    details = col("entry.data.instant.details")
    return entries.select(
        "payload_id",
        (col("index") + 1).alias("position"),
        "area",
        *extra_cols,
        parse_utc_time(col("entry.time")).alias("time_utc"),
        # Cast via JSON text so that only numbers convert: strings keep their quotes and become null.
        *(
            finite(to_json(details[key]).try_cast("double")).alias(name)
            for name, key in MEASURE_KEYS.items()
        ),
    )
