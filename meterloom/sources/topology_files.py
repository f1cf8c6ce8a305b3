"""Validate and parse topology exports: ``.csv`` files with a header, some of which are actually HTML error pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    length,
    lit,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from meterloom.functions.text import (
    is_blank,
    starts_with_markup,
    parse_integer,
    parse_scientific,
)
from meterloom.operators.joins import join_lookup
from meterloom.sources.tables import SCHEMAS

SUFFIX = ".csv"

# Grid model table -> file name suffix of its exports, whose columns are in schema order.
EXPORT_SUFFIXES = {"buses": "_bus.csv", "branches": "_branch.csv"}


def filter_non_blank_lines(file_lines: DataFrame, suffix: str) -> DataFrame:
    """Return the non-blank lines of files whose name ends with ``suffix``."""
    return file_lines.filter(col("file_name").endswith(suffix) & ~is_blank("line"))


def _width(separator: Column) -> Column:
    return length("line") - length(replace("line", separator)) + 1


def _extract_headers(lines: DataFrame, separator: Column) -> DataFrame:
    header = struct(
        col("line_no").alias("header_line_no"),
        starts_with_markup("line").alias("is_html"),
        separator.alias("separator"),
        _width(separator).alias("column_count"),
    )
    return (
        lines.groupBy("file_name")
        .agg(F.min(header).alias("header"))
        .select("file_name", "header.*")
    )


def check_topology_files(file_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return each topology file's status ('empty', 'html' or 'ok'), with the separator and counts for 'ok' files."""
    lines = filter_non_blank_lines(file_lines, SUFFIX)
    headers = _extract_headers(
        lines, when(col("line").contains(";"), ";").otherwise(",")
    )
    is_data_row = col("line_no") > col("header_line_no")
    within_column_count = _width(col("separator")) <= col("column_count")
    file_stats = (
        join_lookup(lines, headers, "file_name", spread_by="line_no")
        .groupBy("file_name", "is_html", "separator", "column_count")
        .agg(
            count_if(is_data_row & within_column_count).alias("row_count"),
            count_if(~within_column_count).alias("skipped_rows"),
        )
    )
    file_names = file_lines.select("file_name").union(landed_files.select("file_name"))
    status = (
        when(col("is_html").isNull(), "empty")
        .when(col("is_html"), "html")
        .otherwise("ok")
    )
    detail_columns = ("separator", "column_count", "row_count", "skipped_rows")
    return (
        file_names.filter(col("file_name").endswith(SUFFIX))
        .distinct()
        .join(file_stats, "file_name", "left")
        .select(
            "file_name",
            status.alias("status"),
            *(when(~col("is_html"), col(name)).alias(name) for name in detail_columns),
        )
    )


def _cast_field_sql(index: int, field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"nullif(get(texts, {index}), '')"
    if isinstance(field.dataType, DoubleType):
        return f"get(numbers, {index})"
    if field.name == "br_status":
        return f"CASE get(texts, {index}) WHEN '0' THEN 0 WHEN '1' THEN 1 END"
    return f"try_cast(get(integers, {index}) AS {field.dataType.simpleString()})"


def parse_exports(
    file_lines: DataFrame, table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the semicolon-delimited 'buses' or 'branches' exports, mapping fields to the schema by position.

    Returns the parsed rows and the rejected lines: every line of a file whose header has the wrong
    column count, and individual lines with too many fields. Short lines are padded with nulls.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    lines = filter_non_blank_lines(file_lines, EXPORT_SUFFIXES[table_name])
    file_reject_reason = when(col("is_html"), "html").otherwise("wrong_header")
    reject_reason = when(col("column_count") != len(schema), file_reject_reason).when(
        _width(lit(";")) > len(schema), "too_many_fields"
    )
    lines = join_lookup(
        lines, _extract_headers(lines, lit(";")), "file_name", spread_by="line_no"
    )
    column_exprs = [
        f"{_cast_field_sql(index, field)} AS {field.name}"
        for index, field in enumerate(schema)
    ]
    parsed = (
        lines.filter(reject_reason.isNull() & (col("line_no") > col("header_line_no")))
        .withColumn("texts", transform(split("line", ";"), lambda text: trim(text)))
        .withColumn("numbers", transform("texts", parse_scientific))
        .withColumn("integers", transform("texts", parse_integer))
        .selectExpr("file_name", "line_no", *column_exprs)
    )
    return parsed, lines.filter(reject_reason.isNotNull()).select(
        "file_name", "line_no", reject_reason.alias("reason"), "line"
    )
