"""Ingestion jobs that load downloaded files into the input tables, upstream of all other jobs.

They are append-only and skip data that is already loaded, so they are safe to rerun after every download.
"""

from pyspark.sql import DataFrame, SparkSession

from meterloom.operators.lineage import stage
from meterloom.plans.stored_archive import StoredArchive
from meterloom.sources import downloads, meter_files
from meterloom.sources.standing import DEFAULT_NUM_SHARDS
from meterloom.sources.store import Store, create_empty_df
from meterloom.sources.tables import (
    append_to_table,
    read_raw_table,
    read_table,
    read_tables,
    drop_superseded_versions,
)
from meterloom.streaming.running_figures import read_appended_readings

_COPY = ["file_name", "copy"]


def land_archive(
    spark: SparkSession, download_dir: str, data_dir: str, manifest: str | None = None
) -> DataFrame:
    """Ingest a directory of meter files and topology exports into ``file_lines`` and ``landed_files``.

    ``manifest`` is a CSV file with a header and two columns: the file name and its size in bytes as
    reported by the source. A file whose size or modification time has changed fully supersedes its
    previous version. Returns the listing of all landed files.
    """
    expected_files = (
        spark.read.csv(manifest, downloads.MANIFEST_SCHEMA, header=True).dropna(
            subset=["file_name"]
        )
        if manifest
        else create_empty_df(spark, downloads.MANIFEST_SCHEMA)
    )
    landed_files = read_raw_table(spark, data_dir, "landed_files")
    current_files = drop_superseded_versions(landed_files, data_dir)
    new_versions = stage(
        downloads.find_new_file_versions(
            spark, download_dir, expected_files, landed_files, current_files
        )
    )
    stored_versions = stage(
        read_raw_table(spark, data_dir, "file_lines")
        .select(_COPY)
        .union(landed_files.select(_COPY))
        .distinct()
    )
    # Mark old versions as superseded first and write the listing last, so an interrupted run never exposes
    # two versions of a file and can be retried.
    superseded_versions = stored_versions.join(
        new_versions, "file_name", "left_semi"
    ).join(new_versions, _COPY, "left_anti")
    if not superseded_versions.isEmpty():
        append_to_table(data_dir, "replaced_copies", superseded_versions)
    lines = downloads.read_numbered_lines(
        spark, download_dir, new_versions.join(stored_versions, _COPY, "left_anti")
    )
    append_to_table(data_dir, "file_lines", lines)
    listing = downloads.build_landed_files(
        new_versions, read_raw_table(spark, data_dir, "file_lines")
    )
    append_to_table(data_dir, "landed_files", listing)
    return read_table(spark, data_dir, "landed_files")


def take_in_download(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    download: int = 1,
    shards: int = DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Ingest the tables of one numbered download into the stored archive, replacing and rescanning its files.

    Returns the incrementally maintained report, with one row per file in the archive.
    """
    archive = StoredArchive(Store(spark, out_dir), shards)
    archive.take_in(
        download, *read_tables(spark, data_dir, "file_lines", "landed_files")
    )
    return archive.report.read()


def streamed_readings(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Return the readings written by ``stream_file_ingest``, excluding those superseded by a later download."""
    readings = read_appended_readings(
        Store(spark, out_dir).folder("stream_file_ingest")
    )
    return meter_files.accepted(drop_superseded_versions(readings, data_dir))


def land_forecasts(spark: SparkSession, download_dir: str, data_dir: str) -> DataFrame:
    """Append saved forecast responses, partitioned into ``area=<number>`` directories, to ``weather_payloads``."""
    return _append_new_rows(
        data_dir,
        "weather_payloads",
        downloads.read_api_responses(spark, download_dir),
        "payload_id",
    )


def land_national_balances(
    spark: SparkSession, download_dir: str, data_dir: str
) -> DataFrame:
    """Append saved national electricity balance responses to ``national_payloads``."""
    return _append_new_rows(
        data_dir,
        "national_payloads",
        downloads.read_api_responses(spark, download_dir),
        "payload_id",
    )


def _append_new_rows(data_dir: str, name: str, rows: DataFrame, key: str) -> DataFrame:
    append_to_table(
        data_dir,
        name,
        rows.join(read_raw_table(rows.sparkSession, data_dir, name), key, "left_anti"),
    )
    return read_table(rows.sparkSession, data_dir, name)
