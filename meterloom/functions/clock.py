"""Wall-clock arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert their input using the session time
zone, which shifts timestamps that fall in a DST gap. These helpers use intervals and dates instead.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    lit,
    sequence,
    substring,
    trunc,
    weekday,
    window,
)

from meterloom.functions.columns import ColumnOrName, as_column
from meterloom.rules import LOCAL_ZONE

# Minimum timestamp: offsets from it are never negative, so truncating them always rounds down.
_ORIGIN = "0001-01-01 00:00:00"


def wall_time_literal(value: date | datetime | str) -> Column:
    """Create a TIMESTAMP_NTZ literal. Dates are interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")


def hours(num_hours: ColumnOrName | int) -> Column:
    """Return an interval of the given number of hours."""
    return expr("INTERVAL 1 HOUR") * (
        lit(num_hours) if isinstance(num_hours, int) else as_column(num_hours)
    )


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    origin = wall_time_literal(_ORIGIN)
    return origin + (as_column(ts) - origin).cast("interval hour")


def hourly(ts: ColumnOrName) -> Column:
    """Truncate to the hour. Cheaper than ``hour_start`` on large tables, but drops rows with null timestamps."""
    return window(ts, "1 hour")["start"]


def interval_since_hour_start(ts: ColumnOrName) -> Column:
    """Return the interval elapsed since the start of the timestamp's hour."""
    elapsed = as_column(ts) - wall_time_literal(_ORIGIN)
    return elapsed - elapsed.cast("interval hour")


def whole_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full hours from ``start`` to a later ``end``."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return seconds_between(start, end) / 3600


def day_of(ts: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(ts).cast("date")


def days_spanned(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the array of dates from ``start`` to a later ``end``, inclusive."""
    return sequence(day_of(start), day_of(end))


def is_in_date_range(
    ts: ColumnOrName, start_date: date | str | None, end_date: date | str | None
) -> Column:
    """Check whether a timestamp is within an inclusive date range. ``None`` leaves that side unbounded.

    The column is compared directly, so the predicate can be pushed down to a Parquet scan.
    """
    start_filter = (
        lit(True)
        if start_date is None
        else as_column(ts) >= wall_time_literal(start_date)
    )
    return (
        start_filter
        if end_date is None
        else start_filter & (as_column(ts) < wall_time_literal(end_date) + hours(24))
    )


def start_of_month(ts: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first of the month, a cheaper grouping key than a yyyy-MM string."""
    return trunc(day_of(ts), "month")


def year_month(ts: ColumnOrName) -> Column:
    """Format a timestamp or date as yyyy-MM."""
    return substring(day_of(ts).cast("string"), 1, 7)


def format_date(ts: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd."""
    return day_of(ts).cast("string")


def format_minute(ts: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm."""
    return substring(as_column(ts).cast("string"), 1, 16)


def is_weekend(ts: ColumnOrName) -> Column:
    """Check whether a timestamp or date falls on a Saturday or Sunday."""
    return weekday(day_of(ts)) >= 5


def utc_to_local(ts: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time."""
    return convert_timezone(lit("UTC"), lit(zone), as_column(ts))


def local_to_utc(ts: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert local time to UTC. Ambiguous or nonexistent times use the offset before the DST transition."""
    return convert_timezone(lit(zone), lit("UTC"), as_column(ts))
