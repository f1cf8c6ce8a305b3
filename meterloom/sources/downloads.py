"""Ingestion of downloaded files from landing folders as input table rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    substring_index,
    unix_micros,
    url_decode,
    xxhash64,
)

from meterloom.functions.clock import utc_to_local, wall_time_literal
from meterloom.functions.numbers import zero_if_null
from meterloom.operators.joins import join_lookup
from meterloom.operators.lineage import stage

MANIFEST_SCHEMA = "file_name string, announced_bytes bigint"


def _to_utc(timestamp: Column) -> Column:
    return wall_time_literal("1970-01-01") + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(timestamp)


def _extract_file_name(uri_col: str) -> Column:
    # A plus sign is literal in a URI path, so escape it to prevent it from being decoded as a space.
    return url_decode(
        replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B"))
    ).alias("file_name")


def read_numbered_lines(
    spark: SparkSession, folder: str, file_versions: DataFrame
) -> DataFrame:
    """Read ``line_no`` and ``line`` from the files that ``file_versions`` lists by ``file_name`` and ``copy``.

    Large files are split into blocks that are read by separate tasks. Each task numbers its own lines,
    and the line counts of the file's preceding blocks provide the offset.
    """
    raw_lines = spark.read.text(folder).select(
        _extract_file_name("_metadata.file_path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    lines = stage(
        join_lookup(
            raw_lines,
            file_versions.select("file_name", "copy"),
            "file_name",
            spread_by="block",
        )
    )
    cumulative_line_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = lines.groupBy("file_name", "block").agg(
        (cumulative_line_count - F.max("serial")).alias("offset")
    )
    lines_with_offsets = lines.join(block_offsets, ["file_name", "block"])
    return lines_with_offsets.selectExpr(
        "file_name", "serial + offset AS line_no", "line", "copy"
    )


def find_new_file_versions(
    spark: SparkSession,
    folder: str,
    manifest: DataFrame,
    landing_history: DataFrame,
    stored_versions: DataFrame,
) -> DataFrame:
    """Find files in the folder or manifest that are not yet stored, or whose size or modification time has changed.

    ``stamp`` hashes the size and modification time. The version ID ``copy`` hashes ``stamp`` and the file's
    row count in ``landing_history``, so retrying an interrupted run produces the same IDs.
    """
    files = spark.read.format("binaryFile").load(folder)
    # Spark lists empty files but returns no rows for them.
    file_names = spark.createDataFrame(
        [(uri,) for uri in files.inputFiles()], "uri string"
    ).select(_extract_file_name("uri"), "uri")
    file_metadata = files.select(
        _extract_file_name("_metadata.file_path"), "length", "modificationTime"
    )
    return (
        file_names.join(manifest.dropDuplicates(["file_name"]), "file_name", "full")
        .join(file_metadata, "file_name", "left")
        .join(
            stored_versions.selectExpr(
                "file_name", "stamp AS held_stamp", "copy AS held_copy"
            ),
            "file_name",
            "left",
        )
        .join(
            landing_history.groupBy("file_name").agg(count("*").alias("landings")),
            "file_name",
            "left",
        )
        .withColumn("stamp", xxhash64("length", "modificationTime"))
        .filter(
            "held_copy IS NULL OR uri IS NOT NULL AND stamp IS DISTINCT FROM held_stamp"
        )
        .withColumn("copy", xxhash64("stamp", "landings"))
    )


def build_landed_files(file_versions: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Build ``landed_files`` rows for results of ``find_new_file_versions`` whose lines are already stored.

    Byte order marks and carriage returns are stripped from stored lines. The announced size is reduced by
    the same amount, so it differs from the stored text size only if it differs from the downloaded size.
    """
    text_sizes = file_lines.groupBy("file_name", "copy").agg(
        F.sum(octet_length("line") + 1).alias("text_bytes")
    )
    return file_versions.join(text_sizes, ["file_name", "copy"], "left").select(
        "file_name",
        (
            col("announced_bytes") - zero_if_null("length") + zero_if_null("text_bytes")
        ).alias("listed_bytes"),
        utc_to_local(_to_utc(coalesce("modificationTime", current_timestamp()))).alias(
            "landed_at"
        ),
        "copy",
        "stamp",
    )


def read_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per saved API response, with a partition column for each ``name=value`` subfolder level.

    ``payload_id`` hashes the file name, content and partition values. ``fetched_at`` is the file's modification time.
    """
    responses = spark.read.text(folder, wholetext=True)
    return responses.select(
        xxhash64("_metadata.file_name", *responses.columns).alias("payload_id"),
        _to_utc(col("_metadata.file_modification_time")).alias("fetched_at"),
        *responses.columns,
    ).withColumnRenamed("value", "body")
