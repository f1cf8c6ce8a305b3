"""Input table schemas, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64
from pyspark.sql.types import StructType

from meterloom.operators.joins import join_lookup
from meterloom.sources.folders import Location
from meterloom.sources.store import create_empty_df

SCHEMAS = {
    "readings": "reading_id bigint, node string, ts timestamp_ntz, kwh double, received_at timestamp_ntz",
    "file_lines": "file_name string, line_no bigint, line string",
    "landed_files": "file_name string, listed_bytes bigint, landed_at timestamp_ntz",
    "buses": (
        "bus_i string, bus_type int, pd double, qd double, gs double, bs double, bus_area bigint, "
        "vm double, va double, base_kv double, zone int, vmax double, vmin double"
    ),
    "branches": (
        "f_bus string, t_bus string, br_r double, br_x double, br_b double, rate_a double, rate_b double, "
        "rate_c double, tap int, shift int, br_status int, angmin int, angmax int, pf int, qf int, pt int, "
        "qt int, mu_sf int, mu_st int, mu_angmin int, mu_angmax int"
    ),
    "node_registry": (
        "node string, commissioned_on date, customer_active boolean, prosumer boolean, max_kwh double, "
        "firmware string"
    ),
    "fault_tickets": (
        "ticket_id bigint, node string, started_at timestamp_ntz, ended_at timestamp_ntz, cause string, "
        "note string"
    ),
    "grid_states": (
        "event_id bigint, bus string, event_time timestamp_ntz, voltage_pu double, energized boolean, "
        "received_at timestamp_ntz"
    ),
    "weather_history": (
        "area bigint, time_utc timestamp_ntz, air_temp_c double, wind_speed_ms double, "
        "relative_humidity_pct double, cloud_cover_pct double"
    ),
    "weather_payloads": "payload_id bigint, area bigint, fetched_at timestamp_ntz, body string",
    "national_payloads": "payload_id bigint, fetched_at timestamp_ntz, body string",
}

# Ingestion is append-only: it tags archive rows with their file version (``copy``) and records superseded versions.
_STORED_SCHEMAS = SCHEMAS | {
    "file_lines": f"{SCHEMAS['file_lines']}, copy bigint",
    "landed_files": f"{SCHEMAS['landed_files']}, copy bigint, stamp bigint",
    "replaced_copies": "file_name string, copy bigint",
}


def _table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def _table_exists(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    return Location(spark, _table_path(data_dir, table_name)).exists()


def _fill_missing_version(df: DataFrame) -> DataFrame:
    return df.fillna(0, "copy") if "copy" in df.columns else df


def drop_superseded_versions(df: DataFrame, data_dir: str) -> DataFrame:
    """Drop archive rows whose file version has been superseded by a later download."""
    superseded = read_raw_table(df.sparkSession, data_dir, "replaced_copies")
    return join_lookup(
        df, superseded, superseded.columns, "left_anti", spread_by=struct(*df.columns)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        _table_path(data_dir, table_name)
    )
    if table_name in ("file_lines", "landed_files") and _table_exists(
        spark, data_dir, "replaced_copies"
    ):
        return drop_superseded_versions(
            read_raw_table(spark, data_dir, table_name), data_dir
        ).select(df.columns)
    return df


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def list_table_files(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """List each file's ``path`` and ``stamp`` (a hash of its size and modification time) without opening it."""
    files = spark.read.format("binaryFile").load(_table_path(data_dir, table_name))
    return files.select("path", xxhash64("length", "modificationTime").alias("stamp"))


def read_files(table_name: str, files: DataFrame) -> DataFrame:
    """Read a subset of the files returned by ``list_table_files``."""
    spark = files.sparkSession
    paths = [path for (path,) in files.select("path").collect()]
    return (
        spark.read.schema(SCHEMAS[table_name]).parquet(*paths)
        if paths
        else create_empty_df(spark, SCHEMAS[table_name])
    )


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all stored rows, including superseded versions. A null ``copy`` defaults to 0.

    Returns an empty DataFrame if the table does not exist yet.
    """
    if not _table_exists(spark, data_dir, table_name):
        return create_empty_df(spark, _STORED_SCHEMAS[table_name])
    return _fill_missing_version(
        spark.read.schema(_STORED_SCHEMAS[table_name]).parquet(
            _table_path(data_dir, table_name)
        )
    )


def append_to_table(data_dir: str, table_name: str, df: DataFrame) -> None:
    """Conform rows to the table's stored schema and append them."""
    df.to(StructType.fromDDL(_STORED_SCHEMAS[table_name])).write.parquet(
        _table_path(data_dir, table_name), mode="append"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream. Archive rows include their file version (``copy``)."""
    path = _table_path(data_dir, table_name)
    if Location(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not the path of a single file.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    reader = spark.readStream.schema(_STORED_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _fill_missing_version(reader.parquet(path))
