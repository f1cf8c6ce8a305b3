"""Daily jobs that merge new data into incremental tables. Use the same ``out_dir`` for every run."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterloom.functions.clock import format_date, day_of, is_in_date_range, year_month
from meterloom.functions.numbers import is_true
from meterloom.operators.lineage import checkpoint, stage
from meterloom.plans import arrivals
from meterloom.session import run_concurrently
from meterloom.sources.feed import has_node_and_time
from meterloom.sources.standing import (
    DEFAULT_NUM_SHARDS,
    IncrementalTable,
    create_sharded_table,
)
from meterloom.sources.store import Store
from meterloom.sources.tables import SCHEMAS, read_files, read_table, list_table_files


def reading_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_date: date | str | None = None,
    last_date: date | str | None = None,
) -> DataFrame:
    """Merge the readings received in a date range (all dates by default) into the current readings table.

    The merge is idempotent and independent of order and batching: an older message never replaces a newer
    one. Only the affected day partitions are rewritten. Rows missing a node or timestamp are quarantined.
    """
    store = Store(spark, out_dir)
    current = IncrementalTable(
        store, "current_readings", arrivals.CURRENT_SCHEMA, "day", format_date("ts")
    )
    quarantine = IncrementalTable(
        store,
        "unplaced_readings",
        SCHEMAS["readings"],
        "month",
        year_month("received_at"),
    )
    incoming = read_table(spark, data_dir, "readings").filter(
        is_in_date_range("received_at", first_date, last_date)
    )
    run_concurrently(
        spark,
        lambda: current.merge(
            arrivals.get_latest_versions(incoming), arrivals.merge_versions
        ),
        lambda: quarantine.upsert(
            incoming.filter(~has_node_and_time()), ["reading_id"]
        ),
    )
    return current.read()


def _get_pending_date_range(
    files: DataFrame, checked_files: DataFrame, run_date: date | str | None
) -> tuple[date | None, date | None]:
    """Return the first and last date to check (``None`` is unbounded). Dates with rows in new files are reprocessed."""
    last_date = run_date and date.fromisoformat(str(run_date))
    (checked_until,) = checked_files.agg(F.max("checked_until")).first()
    if checked_until is None:
        return None, last_date
    new_readings = read_files(
        "readings", files.join(checked_files, files.columns, "left_anti")
    )
    (earliest,) = new_readings.agg(day_of(F.min("received_at"))).first()
    return min(
        checked_until + timedelta(days=1), earliest or date.max
    ), last_date and max(last_date, checked_until)


def daily_quality_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | str | None = None,
    shards: int = DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Check the readings received on each date up to ``run_date``, update per-node metrics and raise alerts.

    Missed dates are backfilled in the same pass; without ``run_date``, all pending dates are processed. If a
    late-arriving file has rows received on a date already checked, runs from that date on are recomputed, so the result
    never depends on when files arrive. The list of checked files is written last, so an interrupted run is safe
    to retry. Returns the full run history.
    """
    store = Store(spark, out_dir)
    node_state = create_sharded_table(
        store, "standing_quality", arrivals.NODE_STATE_SCHEMA, "node", shards
    )
    checked_files = create_sharded_table(
        store, "checked_files", arrivals.CHECKED_FILES_SCHEMA, "path", 1
    )
    seen_hours = IncrementalTable(
        store, "seen_hours", arrivals.SEEN_HOURS_SCHEMA, "month", year_month("day")
    )
    runs = IncrementalTable(
        store,
        "quality_runs",
        arrivals.RUN_HISTORY_SCHEMA,
        "month",
        year_month("run_date"),
    )
    alerts = IncrementalTable(
        store, "quality_alerts", arrivals.RUN_SCHEMA, "month", year_month("run_date")
    )

    # List files before reading the table, so a file that arrives in between is treated as new on the next run.
    files = list_table_files(spark, data_dir, "readings")
    first_date, last_date = _get_pending_date_range(
        files, checked_files.read(), run_date
    )
    pending = read_table(spark, data_dir, "readings").filter(
        is_in_date_range("received_at", first_date, last_date)
    )
    arrival_stats = stage(arrivals.aggregate_arrivals(pending))
    is_finished = is_true(col("run_date") < lit(first_date))
    later_runs = runs.read(
        [
            month
            for month in runs.partitions()
            if first_date and month >= first_date.isoformat()[:7]
        ]
    )
    previous_state = arrivals.get_node_state_before(
        node_state.read(), later_runs, first_date
    )
    seen_before = seen_hours.read_touched_by(arrival_stats).filter(is_finished)
    metrics = checkpoint(
        arrivals.update_node_state(arrival_stats, seen_before, previous_state)
    )
    (latest_date,) = metrics.agg(F.max("run_date")).first()
    if latest_date is not None:
        outdated_alerts = alerts.read_touched_by(arrival_stats).filter(
            ~is_finished & (col("run_date") <= latest_date)
        )
        run_concurrently(
            spark,
            lambda: seen_hours.upsert(arrival_stats, ["node", "day", "run_date"]),
            lambda: runs.upsert(metrics, ["run_date", "node"]),
            lambda: alerts.swap(outdated_alerts, metrics.filter("alert")),
        )
        node_state.upsert(metrics.filter("is_latest"), ["node"])
        checked_files.replace(
            files.withColumn("checked_until", lit(last_date or latest_date))
        )
    return runs.read().drop("before")
