"""Detect spikes in incoming readings against a fixed historical baseline for each node."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from meterloom.functions.clock import wall_time_literal, year_month
from meterloom.operators.joins import join_lookup
from meterloom.operators.spikes import band_aggregates, is_spike, z_score
from meterloom.rules import MIN_HISTORY_VALUES
from meterloom.sources.feed import get_valid_readings
from meterloom.sources.standing import IncrementalTable
from meterloom.sources.store import Store

BASELINE_SCHEMA = "node string, value_count bigint, node_mean double, node_std double"
_BASELINE_METADATA_SCHEMA = "live_from string, history_rows bigint, screening string"


def baselines(history: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation for each node with enough values and nonzero variance."""
    node_stats = (
        get_valid_readings(history)
        .groupBy("node")
        .agg(count("kwh").alias("value_count"), *band_aggregates())
    )
    return node_stats.filter(
        (col("value_count") >= MIN_HISTORY_VALUES) & col("node_std").isNotNull()
    )


class SpikeAlertHandler:
    """Upserts readings outside their node's baseline range into the review queue, keyed by reading ID."""

    SCHEMA = (
        "reading_id bigint, node string, ts timestamp_ntz, kwh double, baseline_mean double, baseline_std double, "
        "z_score double"
    )

    def __init__(self, store: Store):
        self._store = store
        self.table = IncrementalTable(
            store, "spike_review_queue", self.SCHEMA, "month", year_month("ts")
        )

    def prepare(self, readings: DataFrame, live_from: datetime | str) -> str:
        """Build or reuse baselines from the rows received before ``live_from``, and return their version ID.

        If the cutoff or the history row count has changed, the queue is cleared and a new ID is generated.
        """
        history = readings.filter(col("received_at") < wall_time_literal(live_from))
        cache_key = (str(datetime.fromisoformat(str(live_from))), history.count())
        stored_metadata = (
            self._store.has("baseline_basis")
            and self._store.read("baseline_basis", _BASELINE_METADATA_SCHEMA).first()
        )
        if stored_metadata and stored_metadata[:2] == cache_key:
            return stored_metadata["screening"]
        version_id = f"screening-{uuid.uuid4().hex}"
        metadata_df = self._store.spark.range(1).select(
            *map(lit, (*cache_key, version_id))
        )
        metadata_df = metadata_df.toDF("live_from", "history_rows", "screening")
        # Clear the metadata before replacing the baselines, so an interrupted update forces a rebuild.
        self._store.write("baseline_basis", metadata_df.limit(0))
        self._store.write("baselines", baselines(history))
        self.table.replace(self.table.read([]))
        self._store.write("baseline_basis", metadata_df)
        return version_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spikes = (
            join_lookup(
                get_valid_readings(batch),
                self._store.read("baselines", BASELINE_SCHEMA),
                "node",
            )
            .filter(is_spike())
            .distinct()
            .withColumns(
                {
                    "baseline_mean": col("node_mean"),
                    "baseline_std": col("node_std"),
                    "z_score": z_score(),
                }
            )
        )
        self.table.upsert(spikes, ["reading_id"])
