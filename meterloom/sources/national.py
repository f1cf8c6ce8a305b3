"""National electricity balance responses: wide-format CSV with column headers such as ``Import 2022``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    desc,
    explode,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    size,
    split,
    trim,
    when,
)

from meterloom.functions.text import parse_decimal_point

_LABEL_PATTERN = r"(?s)\A(.*) (\d{4})\z"


def _rejection_reason() -> Column:
    first_character = regexp_substr("body", lit(r"\S"))
    return when(first_character.isNull(), "empty").when(first_character == "<", "html")


def find_invalid_responses(national_payloads: DataFrame) -> DataFrame:
    """Return the empty and HTML responses, with the rejection reason in ``problem``."""
    checked_responses = national_payloads.select(
        "payload_id", "fetched_at", _rejection_reason().alias("problem")
    )
    return checked_responses.filter(col("problem").isNotNull())


def national_balance(national_payloads: DataFrame) -> DataFrame:
    """Unpivot the latest valid response to one value per metric and year.

    Cells are matched to headers by position, so no fixed schema is needed. Placeholder columns and
    unpublished values are dropped, and values under duplicate headers are averaged.
    """
    latest_response = (
        national_payloads.filter(_rejection_reason().isNull())
        .orderBy(desc("fetched_at"), desc("payload_id"))
        .limit(1)
    )
    lines = split("body", "\n")
    cells = (
        latest_response.select(
            split(lines[0], ",").alias("label"),
            explode(F.slice(lines, 2, size(lines))).alias("line"),
        )
        .select(inline(arrays_zip("label", split("line", ",").alias("cell"))))
        .select(
            trim("label").alias("label"), parse_decimal_point(trim("cell")).alias("gwh")
        )
    )
    return (
        cells.filter(
            col("gwh").isNotNull()
            & col("label").rlike(_LABEL_PATTERN)
            & ~lower("label").contains("unnamed")
        )
        .groupBy(
            regexp_extract("label", _LABEL_PATTERN, 1).alias("metric"),
            regexp_extract("label", _LABEL_PATTERN, 2).try_cast("int").alias("year"),
        )
        .agg(avg("gwh").alias("gwh"))
    )
