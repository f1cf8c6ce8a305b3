"""Meter files: one ``<node>.txt`` per node, with a header followed by ``node;time;energy`` lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, left, length, size, split, when

from meterloom.functions.columns import with_pushdown_barrier
from meterloom.functions.text import (
    day_first_precision,
    get_field,
    is_blank,
    parse_day_first_time,
    parse_decimal_comma,
)
from meterloom.operators.lineage import stage

SUFFIX = ".txt"
SEPARATOR = ";"
FIELDS = ("node", "time", "energy")


def filter_meter_files(files: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` identifies a meter file, and extract the node from it as ``file_node``."""
    file_name = col("file_name")
    return files.filter(file_name.endswith(SUFFIX)).withColumn(
        "file_node", left(file_name, length(file_name) - len(SUFFIX))
    )


def _parse(file_lines: DataFrame) -> DataFrame:
    raw_time = col("time")
    has_extra_fields = col("too_wide")
    is_header = col("line_no") <= 1
    rejection_reason = (
        when(isnotnull("ts") | is_header | is_blank("line"), None)
        .when(has_extra_fields, "too_many_fields")
        .when(raw_time.isNull(), "missing_time")
        .otherwise("bad_time")
    )
    return (
        filter_meter_files(file_lines)
        .withColumn("fields", split("line", SEPARATOR, len(FIELDS) + 1))
        .withColumns(
            {name: get_field("fields", index) for index, name in enumerate(FIELDS)}
        )
        .withColumn("too_wide", size("fields") > len(FIELDS))
        .withColumn(
            "ts",
            with_pushdown_barrier(
                when(~has_extra_fields & ~is_header, parse_day_first_time(raw_time))
            ),
        )
        .withColumns(
            {
                "kwh": parse_decimal_comma(col("energy")),
                "time_form": day_first_precision(raw_time),
                "reason": rejection_reason,
            }
        )
        .drop("fields", "time", "energy")
    )


def parse_meter_lines(file_lines: DataFrame) -> DataFrame:
    """Parse non-header meter file lines into typed columns. Supports batch and streaming input without a shuffle.

    ``ts`` is set if and only if a line is accepted, and ``reason`` if and only if rejected. Blank lines have neither.
    """
    return _parse(file_lines.filter("line_no > 1"))


def stage_meter_lines(file_lines: DataFrame) -> DataFrame:
    """Parse lines like ``parse_meter_lines`` and stage the result so that a job can reuse it without parsing again.

    Only rejected lines keep their raw text. Headers are included, with null ``ts`` and ``reason``.
    """
    return stage(
        _parse(file_lines).withColumn("line", when(isnotnull("reason"), col("line")))
    )


def accepted(parsed_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the accepted lines: those with at most three fields and a valid timestamp in the second."""
    return parsed_lines.filter(col("ts").isNotNull()).select(
        "file_node", "line_no", "node", "ts", "kwh", *extra_cols
    )


def rejected(parsed_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rejected lines, each with its rejection reason and raw text."""
    return parsed_lines.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line", *extra_cols
    )


def reading_lines(file_lines: DataFrame) -> DataFrame:
    """Parse all meter files and return the accepted lines as typed readings."""
    return accepted(parse_meter_lines(file_lines))
