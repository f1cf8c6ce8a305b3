"""Sets of hours within a day, represented as 24-bit masks.

A bitmask stores a node's whole day in one row. Masks are partially aggregated with ``bit_or`` before the
shuffle and are unaffected by duplicate readings, which avoids a distinct over all timestamps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    expr,
    getbit,
    length,
    lit,
    sequence,
    when,
)

from meterloom.functions.clock import day_of
from meterloom.functions.columns import ColumnOrName, as_column

HOURS_OF_DAY = range(24)


def _hour_bit(hour: Column) -> Column:
    return call_function("shiftleft", lit(1), hour)


def collect_hours(ts: ColumnOrName, condition: Column | None = None) -> Column:
    """Aggregate timestamps into an hour-of-day bitmask, optionally only for rows matching ``condition``."""
    bit = _hour_bit(F.hour(ts))
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def hours_spanned(
    day: ColumnOrName, first_ts: ColumnOrName, last_ts: ColumnOrName
) -> Column:
    """Return the mask of hours in ``day`` from ``first_ts`` to ``last_ts``, inclusive. ``day`` must be in range."""
    first_hour = when(as_column(day) == day_of(first_ts), F.hour(first_ts)).otherwise(0)
    last_hour = when(as_column(day) == day_of(last_ts), F.hour(last_ts)).otherwise(23)
    return _hour_bit(last_hour + 1) - _hour_bit(first_hour)


def hour_set_difference(hour_set: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the hours in ``hour_set`` but not in ``other``. A null ``other`` is treated as empty."""
    return as_column(hour_set).bitwiseAND(bitwise_not(coalesce(other, lit(0))))


def contains_hour(hour_set: ColumnOrName, hour: Column | int) -> Column:
    """Return 1 if the set contains the hour, otherwise 0."""
    return getbit(hour_set, lit(hour))


def earliest(hour_set: str) -> Column:
    """Return the earliest hour in a non-empty set."""
    return expr(f"bit_count(({hour_set} & -{hour_set}) - 1)")


def latest(hour_set: str) -> Column:
    """Return the latest hour in a non-empty set."""
    return length(F.bin(hour_set)) - 1


def members(hour_set: ColumnOrName) -> Column:
    """Return the hours in a set as an ascending array."""
    return F.filter(
        sequence(lit(0), lit(23)), lambda hour: contains_hour(hour_set, hour) == 1
    )
