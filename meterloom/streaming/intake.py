"""Ingestion step for the streaming feed jobs: quarantine invalid or late rows and find a batch's date partitions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, unix_date, when

from meterloom.functions.clock import format_date, day_of, hours, year_month
from meterloom.functions.columns import ColumnOrName
from meterloom.rules import LATE_HOURS
from meterloom.session import run_concurrently
from meterloom.sources.feed import has_node_and_time, get_valid_readings
from meterloom.sources.standing import BatchLog
from meterloom.sources.store import Store
from meterloom.sources.tables import SCHEMAS

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class DayPartitions:
    """A set of dates identifying the log or table partitions that a batch must read."""

    dates: frozenset[date]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        ts: ColumnOrName = "ts",
        write: Callable[[DataFrame], None] | None = None,
    ) -> DayPartitions:
        """Collect the distinct dates of ``ts``, ignoring null timestamps.

        If given, ``write`` is called with the rows and must consume them all. The dates are then observed
        during that write, which avoids a second scan.
        """
        dated_df = df.withColumn("day_number", unix_date(day_of(ts)))
        days_agg = collect_set("day_number").alias("days")
        if write is None:
            result = dated_df.agg(days_agg).first()
        else:
            observation = Observation()
            write(dated_df.observe(observation, days_agg).drop("day_number"))
            result = observation.get
        return cls(
            frozenset(_EPOCH + timedelta(epoch_day) for epoch_day in result["days"])
        )

    def __bool__(self) -> bool:
        return bool(self.dates)

    def with_neighbours(self, offset_days: int) -> DayPartitions:
        """Return these dates plus each date shifted by ``offset_days``."""
        shiftable_dates = self.dates - {date.max if offset_days > 0 else date.min}
        return DayPartitions(
            self.dates | {day + timedelta(offset_days) for day in shiftable_dates}
        )

    @property
    def first(self) -> date:
        """The earliest date."""
        return min(self.dates)

    @property
    def first_month(self) -> str:
        """The month of the earliest date, formatted as yyyy-MM."""
        return self.first.isoformat()[:7]

    @property
    def labels(self) -> list[str]:
        """The sorted partition values, formatted as yyyy-MM-dd."""
        return sorted(day.isoformat() for day in self.dates)


def is_late() -> Column:
    """Return whether a row arrived more than ``LATE_HOURS`` after its event time."""
    return col("received_at") > col("ts") + hours(LATE_HOURS)


def filter_on_time_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that have a node and a timestamp and are not late."""
    return get_valid_readings(readings).filter(~is_late())


class FeedIngestor:
    """Maintains a streaming job's logs of on-time readings and quarantined rows."""

    def __init__(self, store: Store):
        self._spark = store.spark
        quarantine_schema = f"{SCHEMAS['readings']}, reason string"
        self._set_aside = BatchLog(
            store, "set_aside", quarantine_schema, year_month("received_at")
        )
        self.log = BatchLog(
            store, "timely_readings", SCHEMAS["readings"], format_date("ts")
        )

    def screen(self, batch: DataFrame, batch_id: int) -> DayPartitions:
        """Quarantine invalid or late rows with a reason, and return the date partitions of the remaining rows."""
        reject_reason = when(~has_node_and_time(), "no_node_or_time").when(
            is_late(), "late"
        )

        def write_quarantine(df: DataFrame) -> None:
            self._set_aside.append(
                batch_id,
                df.withColumn("reason", reject_reason).filter(
                    col("reason").isNotNull()
                ),
            )

        return DayPartitions.of(
            batch,
            when(has_node_and_time() & ~is_late(), col("ts")),
            write=write_quarantine,
        )

    def admit(self, batch: DataFrame, batch_id: int) -> DayPartitions:
        """Run ``screen`` and also append the on-time rows to the log."""
        partitions, _ = run_concurrently(
            self._spark,
            lambda: self.screen(batch, batch_id),
            lambda: self.log.append(batch_id, filter_on_time_readings(batch)),
        )
        return partitions
