"""A single scheduler job that refreshes outputs after a new download, and a reader for the resulting series."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterloom.jobs import archive, integration, scan
from meterloom.session import run_concurrently
from meterloom.sources.store import Store


def refresh_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Rerun the archive audit, scan and integration, then rebuild the report and dashboard from the results.

    Returns the dashboard's summary metrics.
    """

    def build_tasks(*jobs) -> list[partial]:
        return [partial(job, spark, data_dir, out_dir) for job in jobs]

    rebuild_task = partial(
        integration.scan_and_integrate, Store(spark, out_dir), data_dir
    )
    run_concurrently(
        spark,
        rebuild_task,
        *build_tasks(archive.landing_audit, archive.topology_file_check)
    )
    _, summary = run_concurrently(
        spark, *build_tasks(scan.quality_report, integration.dashboard_refresh)
    )
    return summary


def hourly_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
) -> DataFrame:
    """Return the stored grid-wide hourly series between two dates, defaulting to the full date range."""
    return integration.hourly_series_in_range(
        spark, data_dir, out_dir, first_day, last_day
    )
