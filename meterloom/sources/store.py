"""A job's output folder, with one subfolder per table."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from meterloom.session import run_concurrently
from meterloom.sources.folders import Location, get_shared_folder

log = logging.getLogger(__name__)

# Makes Spark write a _SUCCESS marker, which distinguishes a complete table from a partial write.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    },
}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so Spark plans no work for it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


class Store:
    """Storage for the tables and job summaries under one output folder.

    If ``out_dir`` is omitted, a new subfolder of the cluster's shared folder is used.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        if out_dir is None:
            self.root = get_shared_folder(spark) / f"meterloom-{uuid.uuid4().hex}"
            log.info("writing outputs to %s", self.root.path)
        else:
            self.root = Location(spark, str(out_dir))

    def folder(self, name: str) -> Store:
        """Return a store rooted at the given subfolder."""
        return Store(self.spark, (self.root / name).path)

    def has(self, name: str) -> bool:
        """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
        return (self.root / name / "_SUCCESS").exists()

    def read(
        self,
        name: str,
        schema: StructType | str,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read a table with an explicit schema."""
        reader = self.spark.read.format(file_format).options(
            **{**FORMAT_OPTIONS[file_format], **options}
        )
        return reader.schema(schema).load((self.root / name).path)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
        **options: str,
    ) -> DataFrame:
        """Overwrite a table and return it read back from storage."""
        writer = df.write.format(file_format).options(
            **{**FORMAT_OPTIONS[file_format], **SUCCESS_MARKER_OPTIONS, **options}
        )
        writer.save(
            (self.root / name).path,
            mode="overwrite",
            partitionBy=partition_by,
            partitionOverwriteMode="static",
        )
        stored_df = self.read(name, df.schema, file_format, **options)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def write_partitions(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Write to a Parquet table with dynamic partition overwrite, replacing only the partitions in ``df``."""
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_by
        )
        writer.parquet((self.root / name).path, mode="overwrite")

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> list[DataFrame]:
        """Write several Parquet tables concurrently and return them read back from storage.

        If building a table's plan triggers Spark actions, pass a callable so that those also run concurrently.
        """

        def write_table(
            name: str, source: DataFrame | Callable[[], DataFrame]
        ) -> DataFrame:
            return self.write(
                name, source if isinstance(source, DataFrame) else source()
            )

        return run_concurrently(
            self.spark,
            *(partial(write_table, name, source) for name, source in tables.items()),
        )

    def report(self, name: str, **metrics: object) -> None:
        """Log a job summary and save it as ``<name>.json``. With ``success=False``, log it as a warning."""
        summary_json = json.dumps(metrics, default=str, ensure_ascii=False)
        log.log(
            logging.INFO if metrics.get("success", True) else logging.WARNING,
            "%s: %s",
            name,
            summary_json,
        )
        (self.root / f"{name}.json").write_text(summary_json + "\n")
