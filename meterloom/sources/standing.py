"""Parquet tables updated incrementally by scheduled and streaming jobs. Each table supports one writer at a time."""

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from meterloom.operators.lineage import stage
from meterloom.rules import InvalidParameterError
from meterloom.sources.store import Store, create_empty_df

DEFAULT_NUM_SHARDS = 8


class IncrementalTable:
    """A table that is updated by rewriting only the affected partitions.

    Each partition has two slots, ``<partition>=<label>/slot=0`` and ``slot=1``. An update is written to the inactive
    slots, then committed atomically across partitions by a small manifest that points to them. The manifest also
    alternates between two files. If a job fails at any point, readers see either the complete old or new version.

    ``label`` is an expression for a row's partition value, which must be a short, plain string.
    """

    def __init__(
        self, store: Store, name: str, schema: str, partition: str, label: Column
    ):
        self._store = store
        self.name = name
        self._schema = StructType.fromDDL(schema)
        self._partition = partition
        self._label = label
        self._folder = store.root / name

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest()["version"] > 0

    def partitions(self) -> list[str]:
        """List the stored partition values."""
        return list(self._manifest()["slots"])

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is empty before the first write."""
        paths = [
            (self._folder / f"{self._partition}={value}/slot={slot}").path
            for value, slot in self._manifest()["slots"].items()
            if partitions is None or value in partitions
        ]
        spark = self._store.spark
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self._schema)
        )

    def read_from(self, start_partition: str) -> DataFrame:
        """Read the partitions whose values sort at or after ``start_partition``."""
        return self.read(
            [value for value in self.partitions() if value >= start_partition]
        )

    def read_touched_by(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of ``df`` belong to."""
        return self.read(self.partitions_of(df) if self.exists() else [])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``."""
        return [value for (value,) in df.select(self._label).distinct().collect()]

    def replace(self, df: DataFrame, partitions: Sequence[str] | None = None) -> None:
        """Overwrite the whole table with ``df``, or only the given ``partitions``, which must cover all its rows."""
        manifest = self._manifest()
        existing_files = self._files(partitions)
        active_slots = manifest["slots"]
        inactive_slot = self._label.isin(
            [value for value in active_slots if active_slots[value] == 0]
        ).cast("int")
        output_df = df.select(
            *self._schema.names,
            self._label.alias(self._partition),
            inactive_slot.alias("slot"),
        )
        self._store.write_partitions(
            self.name,
            output_df.hint("rebalance", self._partition),
            self._partition,
            "slot",
        )
        unchanged_slots = (
            {}
            if partitions is None
            else {
                value: active_slots[value]
                for value in active_slots.keys() - set(partitions)
            }
        )
        written_slots = {
            value: int(slot)
            for value, slot, _ in self._files(partitions) - existing_files
        }
        self._publish(
            manifest
            | {
                "version": manifest["version"] + 1,
                "slots": unchanged_slots | written_slots,
            }
        )

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``."""
        if not self.exists():
            self.replace(updates)
            return
        updates = stage(updates.select(*self._schema.names))
        if affected_partitions := self.partitions_of(updates):
            self.replace(
                merge_fn(self.read(affected_partitions), updates), affected_partitions
            )

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. A key must always map to the same partition."""
        self.merge(
            updates,
            lambda existing, incoming: existing.join(
                incoming, list(keys), "left_anti"
            ).unionByName(incoming),
        )

    def accumulate(
        self,
        batch_id: int,
        batch_df: DataFrame,
        keys: list[str],
        aggregates: Mapping[str, Callable],
    ) -> None:
        """Merge a batch into each key's running aggregates. The ``batch`` column prevents double counting on retry."""

        def merge_aggregates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            grouped = existing.unionByName(
                incoming.join(existing, [*keys, "batch"], "left_anti")
            ).groupBy(keys)
            return grouped.agg(
                *(
                    agg_fn(name).alias(name)
                    for name, agg_fn in {**aggregates, "batch": F.max}.items()
                )
            )

        self.merge(
            batch_df.withColumn("batch", lit(batch_id).cast("bigint")), merge_aggregates
        )

    def swap(self, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace the stored ``old_rows`` with ``new_rows``, rewriting only the partitions where they differ."""
        if not self.exists():
            self.replace(new_rows)
            return
        new_rows = stage(new_rows.select(*self._schema.names))
        deletes = stage(old_rows.exceptAll(new_rows))
        inserts = stage(new_rows.exceptAll(old_rows))
        if affected_partitions := self.partitions_of(deletes.union(inserts)):
            self.replace(
                self.read(affected_partitions).exceptAll(deletes).union(inserts),
                affected_partitions,
            )

    def _files(self, partitions: Sequence[str] | None) -> set[tuple[str, ...]]:
        """Return (partition value, slot, file name) for files in both slots of the given partitions, or of all."""
        files = self._folder.glob(
            f"{self._partition}={{{','.join(partitions or '*')}}}/slot=?/*.parquet"
        )
        return {
            tuple(part.rpartition("=")[2] for part in file.path.split("/")[-3:])
            for file in files
        }

    def _manifest(self) -> dict:
        versions = [{"version": 0, "partition": self._partition, "slots": {}}]
        for file in self._folder.glob("_manifest-?.json"):
            # Skip truncated manifests, which were never committed.
            with suppress(json.JSONDecodeError):
                versions.append(json.loads(file.read_text()))
        manifest = max(versions, key=itemgetter("version"))
        if manifest["partition"] != self._partition:
            raise InvalidParameterError(
                f"{self.name} is stored by {manifest['partition']}, not by {self._partition}."
            )
        return manifest

    def _publish(self, manifest: dict) -> None:
        (self._folder / f"_manifest-{manifest['version'] % 2}.json").write_text(
            json.dumps(manifest, sort_keys=True)
        )


def create_sharded_table(
    store: Store,
    name: str,
    schema: str,
    shard_key: str,
    shards: int = DEFAULT_NUM_SHARDS,
) -> IncrementalTable:
    """Create a hash-partitioned table for data with no time key. With more shards, small updates rewrite less data."""
    if shards < 1:
        raise InvalidParameterError("A table needs at least one shard.")
    return IncrementalTable(
        store,
        name,
        schema,
        f"shard_of_{shards}",
        pmod(xxhash64(shard_key), shards).cast("string"),
    )


class BatchLog:
    """An append-only table partitioned by ``period`` and micro-batch.

    A retried batch overwrites its own output, and reads neither list nor open files in unrequested periods.
    """

    def __init__(self, store: Store, name: str, schema: str, period: Column):
        self._store = store
        self.name = name
        self._folder = store.root / name
        self._schema = StructType.fromDDL(schema)
        self._period = period

    def append(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write the rows of one micro-batch."""
        output_df = batch_df.select(
            *self._schema.names,
            self._period.alias("period"),
            lit(batch_id).alias("batch"),
        )
        self._store.write_partitions(self.name, output_df, "period", "batch")

    def read(
        self, periods: Sequence[str] = ("*",), before_batch: int | None = None
    ) -> DataFrame:
        """Read the stored rows, optionally filtered to the given periods or to batches before ``before_batch``."""
        paths = [
            folder.path
            for folder in self._folder.glob(f"period={{{','.join(periods)}}}")
        ]
        if not paths or before_batch == 0:
            # The always-false filter lets Spark eliminate a join with this DataFrame without computing the other side.
            return create_empty_df(self._store.spark, self._schema).filter(lit(False))
        reader = self._store.spark.read.schema(
            StructType([*self._schema, StructField("batch", LongType())])
        )
        df = reader.option("basePath", self._folder.path).parquet(*paths)
        if before_batch is not None:
            df = df.filter(col("batch") < before_batch)
        return df.select(*self._schema.names)

    def read_batch(self, period: str, batch_id: int) -> DataFrame:
        """Read the rows written by one micro-batch for one period."""
        partition_path = f"{self.name}/period={period}/batch={batch_id}"
        return (
            self._store.read(partition_path, self._schema)
            if (self._store.root / partition_path).exists()
            else self.read([])
        )
