"""Numeric column helpers for null handling, aggregation, percentages and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    percentile_approx,
    rint,
    struct,
    try_divide,
    when,
)

from meterloom.functions.columns import ColumnOrName, as_column

# Extra decimal places kept when pre-rounding. Smaller differences are treated as floating-point noise.
_PRE_ROUND_SCALE = 8

_QUANTILE_ACCURACY = 1000


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), as_column(value))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the values, optionally only for rows matching ``condition``. Return 0 if there are none."""
    return zero_if_null(
        F.sum(value if condition is None else when(condition, as_column(value)))
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is null or 0."""
    return try_divide(100.0 * as_column(numerator), denominator)


def round_half_even(value: ColumnOrName, scale: int) -> Column:
    """Round half to even, pre-rounding so that floating-point summation error does not affect ties."""
    return bround(F.round(value, scale + _PRE_ROUND_SCALE), scale)


def at_meter_precision(kwh: ColumnOrName) -> Column:
    """Round energy to meter precision (three decimals) so that comparisons do not depend on summation order."""
    return rint(as_column(kwh) * 1000) / 1000


def peak(kwh: ColumnOrName, ts: ColumnOrName) -> Column:
    """Aggregate to a struct with the ``kwh`` and ``ts`` of the maximum value, breaking ties by earliest ``ts``."""
    candidate = struct(
        (-at_meter_precision(kwh)).alias("rank"),
        as_column(ts).alias("ts"),
        as_column(kwh).alias("kwh"),
    )
    return F.min(when(as_column(kwh).isNotNull(), candidate))


def approx_quantiles(value: ColumnOrName, quantiles: dict[str, float]) -> list[Column]:
    """Return an aggregate column per named quantile, from one mergeable sketch with at most 0.1% rank error."""
    estimates = percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
