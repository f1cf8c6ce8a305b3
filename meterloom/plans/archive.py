"""Per-file audits of the downloaded archive."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    bround,
    coalesce,
    col,
    count,
    lit,
    min_by,
    octet_length,
    translate,
    when,
)

from meterloom.functions.clock import day_of
from meterloom.functions.numbers import zero_if_null, round_half_even
from meterloom.functions.text import is_blank, starts_with_markup
from meterloom.operators.coverage import build_hour_bitmaps, compute_bitmap_coverage
from meterloom.operators.lineage import checkpoint
from meterloom.sources.meter_files import parse_meter_lines, reading_lines


def audit_download(file_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Validate each downloaded file against the download manifest."""
    file_stats = file_lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line") + 1).alias("actual_bytes"),
        min_by(
            starts_with_markup("line"), when(~is_blank("line"), col("line_no"))
        ).alias("is_html"),
    )
    status = (
        when(col("landed_at").isNull(), "unlisted")
        .when(col("line_count").isNull(), "empty")
        .when(col("is_html"), "html")
        .when(col("listed_bytes").isNull(), "size_unknown")
        .when(col("listed_bytes") != col("actual_bytes"), "size_mismatch")
        .otherwise("ok")
    )
    return file_stats.join(landed_files, "file_name", "full").select(
        "file_name",
        zero_if_null("line_count").alias("line_count"),
        zero_if_null("actual_bytes").alias("actual_bytes"),
        "listed_bytes",
        status.alias("status"),
    )


def profile_files(file_lines: DataFrame) -> DataFrame:
    """Return the record count, min/max/mean energy and date range of each meter file that has readings."""
    return (
        reading_lines(file_lines)
        .groupBy(col("file_node").alias("node"))
        .agg(
            count("*").alias("records"),
            bround(F.min("kwh"), 2).alias("min_kwh"),
            bround(F.max("kwh"), 2).alias("max_kwh"),
            round_half_even(avg("kwh"), 2).alias("mean_kwh"),
            day_of(F.min("ts")).alias("first_date"),
            day_of(F.max("ts")).alias("last_date"),
        )
    )


def _ascii_lower(col_name: str) -> Column:
    return translate(col_name, string.ascii_uppercase, string.ascii_lowercase)


def find_node_name_mismatches(file_lines: DataFrame) -> DataFrame:
    """Find node names in a meter file's reading lines that differ from the node in its file name."""
    mismatch_kind = (
        when(col("line_node") == "", "empty")
        .when(_ascii_lower("line_node") == _ascii_lower("file_node"), "case_only")
        .otherwise("other_node")
    )
    return (
        reading_lines(file_lines)
        .withColumn("line_node", coalesce("node", lit("")))
        .filter(col("line_node") != col("file_node"))
        .groupBy("file_node", "line_node")
        .agg(
            mismatch_kind.alias("kind"),
            count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def compute_single_format_loss(file_lines: DataFrame) -> DataFrame:
    """Count the readings and hours each meter file would lose if only its first timestamp format were parsed."""
    lines = (
        parse_meter_lines(file_lines)
        .filter(col("ts").isNotNull())
        .withColumn("node", col("file_node"))
    )
    keys = ("node", "time_form")
    bitmaps = checkpoint(
        build_hour_bitmaps(
            lines,
            count("*").alias("lines"),
            F.min("line_no").alias("line_no"),
            keys=keys,
        )
    )
    by_format = compute_bitmap_coverage(
        bitmaps,
        F.sum("lines").alias("lines"),
        F.min("line_no").alias("line_no"),
        keys=keys,
    )
    first_format_stats = by_format.groupBy("node").agg(
        min_by("time_form", "line_no").alias("first_form"),
        F.sum("lines").alias("records"),
        min_by("lines", "line_no").alias("kept"),
        min_by("missing_hours", "line_no").alias("missing_hours_kept"),
    )
    merged_bitmaps = bitmaps.groupBy("node", "day", "phase").agg(
        bit_or("marks").alias("marks")
    )
    return first_format_stats.join(
        compute_bitmap_coverage(merged_bitmaps), "node"
    ).select(
        "node",
        "first_form",
        "records",
        "kept",
        (col("records") - col("kept")).alias("lost"),
        "missing_hours",
        "missing_hours_kept",
    )
