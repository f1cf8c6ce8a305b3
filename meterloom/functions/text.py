"""Strict parsers for fields in downloaded text files. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    ltrim,
    nullif,
    replace,
    trim,
    when,
)

from meterloom.functions.columns import ColumnOrName
from meterloom.functions.numbers import finite

# Accepted timestamp and number formats. Spark's casts are far more lenient, so input is validated first.
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_DAY_FIRST_TIME = rf"\d\d\.\d\d\.(?!0000)\d{{4}}( {_HOUR_MINUTE}(:[0-5]\d)?)?"
_UTC_TIME = rf"(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\dZ"
_DECIMAL_COMMA = r"-?\d+(,\d+)?"
_DECIMAL_POINT = r"-?\d+(\.\d+)?"
_SCIENTIFIC = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_INTEGER = r"[+-]?\d+"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def starts_with_markup(line: ColumnOrName) -> Column:
    """Check whether a line starts with ``<`` after any leading spaces, as in an HTML error page."""
    return ltrim(line).startswith("<")


def get_field(fields: ColumnOrName, index: int) -> Column:
    """Return the trimmed field at a zero-based index, or null if it is missing or empty."""
    return nullif(trim(get(fields, index)), lit(""))


def parse_day_first_time(text: Column) -> Column:
    """Parse ``dd.MM.yyyy``, ``dd.MM.yyyy HH:mm`` or ``dd.MM.yyyy HH:mm:ss``."""
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso_timestamp = concat(iso_date, text.substr(11, 9))
    return when(
        _matches_fully(text, _DAY_FIRST_TIME), iso_timestamp.try_cast("timestamp_ntz")
    )


def day_first_precision(text: Column) -> Column:
    """Return the precision of a valid day-first timestamp string: 'date', 'minutes' or 'seconds'."""
    length = F.length(text)
    return (
        when(length == len("dd.MM.yyyy"), "date")
        .when(length == len("dd.MM.yyyy HH:mm"), "minutes")
        .otherwise("seconds")
    )


def parse_utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as a TIMESTAMP_NTZ in UTC."""
    return when(
        _matches_fully(text, _UTC_TIME), text.substr(1, 19).try_cast("timestamp_ntz")
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse a decimal-comma number such as ``-1 234,25``."""
    without_spaces = replace(text, lit(" "))
    number = replace(without_spaces, lit(","), lit(".")).try_cast("double")
    return when(_matches_fully(without_spaces, _DECIMAL_COMMA), finite(number))


def parse_decimal_point(text: Column) -> Column:
    """Parse a decimal-point number such as ``-1234.25``."""
    return when(_matches_fully(text, _DECIMAL_POINT), finite(text.try_cast("double")))


def parse_scientific(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent, such as ``2.5E-04``."""
    return when(_matches_fully(text, _SCIENTIFIC), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse an integer with an optional sign."""
    return when(_matches_fully(text, _INTEGER), text.try_cast("bigint"))
