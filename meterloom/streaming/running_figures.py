"""Running aggregates with one state row per file or node, so late data never needs to be dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, stddev_samp, struct

from meterloom.functions.numbers import total
from meterloom.session import run_concurrently
from meterloom.sources.feed import get_valid_readings
from meterloom.sources.meter_files import accepted, rejected, stage_meter_lines
from meterloom.sources.standing import create_sharded_table
from meterloom.sources.store import Store, create_empty_df

LOAD_RECORD_SCHEMA = (
    "file_name string, copy bigint, accepted bigint, blank bigint, rejected bigint, total_kwh double, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz, batch bigint"
)
NODE_STATUS_SCHEMA = (
    "node string, records bigint, negatives bigint, mean_kwh double, std_kwh double, last_ts timestamp_ntz, "
    "last_kwh double, last_received_at timestamp_ntz"
)

_FILE_VERSION_KEY = ["file_name", "copy"]
_APPENDED_SCHEMA = "file_node string, line_no bigint, node string, ts timestamp_ntz, kwh double, file_name string, copy bigint"


def load_records(parsed_lines: DataFrame) -> DataFrame:
    """Aggregate each file version's data lines into accepted, blank and rejected counts, total kWh and time range."""
    by_file_version = parsed_lines.filter("line_no > 1").groupBy(_FILE_VERSION_KEY)
    return by_file_version.agg(
        count("ts").alias("accepted"),
        (count("*") - count("ts") - count("reason")).alias("blank"),
        count("reason").alias("rejected"),
        total("kwh", col("ts").isNotNull()).alias("total_kwh"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


class FileLoadHandler:
    """Parses each batch once, appends its readings and rejected lines, and updates the per-file load records.

    All output is keyed by file name and version (``copy``), so a re-downloaded file is not double-counted.
    """

    _FIGURES = dict.fromkeys(["accepted", "blank", "rejected", "total_kwh"], F.sum)
    _FIGURES |= {"first_ts": F.min, "last_ts": F.max}

    def __init__(self, store: Store, shards: int):
        self._store = store
        self.table = create_sharded_table(
            store, "load_records", LOAD_RECORD_SCHEMA, "file_name", shards
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def write_batch_partition(table_name: str, df: DataFrame) -> None:
            self._store.write_partitions(
                table_name, df.withColumn("batch", lit(batch_id)), "batch"
            )

        parsed_lines = stage_meter_lines(batch)
        run_concurrently(
            self._store.spark,
            lambda: write_batch_partition(
                "meter_readings", accepted(parsed_lines, *_FILE_VERSION_KEY)
            ),
            lambda: write_batch_partition(
                "rejected_lines", rejected(parsed_lines, "copy")
            ),
            lambda: self.table.accumulate(
                batch_id, load_records(parsed_lines), _FILE_VERSION_KEY, self._FIGURES
            ),
        )


def read_appended_readings(store: Store) -> DataFrame:
    """Return the readings stored by ``FileLoadHandler`` for all file versions (empty before its first batch)."""
    if not (store.root / "meter_readings").exists():
        return create_empty_df(store.spark, _APPENDED_SCHEMA)
    return store.read("meter_readings", _APPENDED_SCHEMA)


def node_status(readings: DataFrame) -> DataFrame:
    """Compute each node's all-time counts, mean, standard deviation, latest reading and latest arrival time."""
    latest_reading = F.max(struct("ts", "received_at", "reading_id", "kwh"))
    return (
        get_valid_readings(readings)
        .groupBy("node")
        .agg(
            count("*").alias("records"),
            count_if(col("kwh") < 0).alias("negatives"),
            avg("kwh").alias("mean_kwh"),
            stddev_samp("kwh").alias("std_kwh"),
            latest_reading["ts"].alias("last_ts"),
            latest_reading["kwh"].alias("last_kwh"),
            F.max("received_at").alias("last_received_at"),
        )
    )
