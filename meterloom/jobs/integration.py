"""Jobs that total the archive, bring in weather and national statistics, and feed the dashboard."""

from collections.abc import Callable
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.clock import is_in_date_range
from meterloom.jobs.scan import has_report, get_or_create_report, write_report
from meterloom.operators.lineage import checkpoint
from meterloom.operators.profiling import profile_nulls
from meterloom.plans import consumption
from meterloom.plans.report import type_counts
from meterloom.plans.scan import flatten_report, scan_meter_files
from meterloom.session import run_concurrently
from meterloom.sources import forecasts, national
from meterloom.sources.meter_files import accepted, reading_lines, stage_meter_lines
from meterloom.sources.store import Store, create_empty_df
from meterloom.sources.tables import read_table

# The stored outputs that other jobs read, with their schemas.
_OUTPUTS = {
    "hourly_consumption": "ts timestamp_ntz, total_kwh double, year_month string",
    "national_balance": "metric string, year int, gwh double",
    "weather_forecast": "payload_id bigint, position int, area bigint, time_utc timestamp_ntz, "
    + ", ".join(f"{measure} double" for measure in forecasts.MEASURES),
    "annual": "year int, total_kwh double, hourly_readings bigint, total_gwh double, "
    + ", ".join(f"{metric} double" for metric in consumption.NATIONAL_METRICS),
}


def _read_meter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_lines(read_table(spark, data_dir, "file_lines"))


def _compute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption.compute_totals_by_time(_read_meter_lines(spark, data_dir))


def _read_output_or_empty(store: Store, name: str) -> DataFrame:
    return (
        store.read(name, _OUTPUTS[name])
        if store.has(name)
        else create_empty_df(store.spark, _OUTPUTS[name])
    )


def _has_integrated_outputs(store: Store) -> bool:
    return store.has("annual") and store.has("hourly_consumption")


def _write_totals(store: Store, lines: DataFrame) -> DataFrame:
    totals = checkpoint(consumption.compute_time_and_node_totals(lines))
    series = totals.dropna(subset=["ts"]).drop("node")
    stored, _, summary = run_concurrently(
        store.spark,
        lambda: store.write("hourly_consumption", series),
        lambda: store.write("hourly_consumption_csv", series.orderBy("ts"), "csv"),
        consumption.summarize_peak(totals).first,
    )
    store.report("hourly_consumption", **summary.asDict())
    return stored


def hourly_consumption(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add up all meter files into the grid-wide series, and store it as Parquet and as CSV."""
    return _write_totals(Store(spark, out_dir), _read_meter_lines(spark, data_dir))


def hourly_series_in_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date | str | None = "2021-02-10",
    last_day: date | str | None = "2022-11-20",
) -> DataFrame:
    """Give the stored grid-wide series within a range of whole days, making it first if it lacks."""
    store = Store(spark, out_dir)
    if not store.has("hourly_consumption"):
        _write_totals(store, _read_meter_lines(spark, data_dir))
    return (
        _read_output_or_empty(store, "hourly_consumption")
        .filter(is_in_date_range("ts", first_day, last_day))
        .select("ts", "total_kwh")
    )


def weather_forecast_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the forecast responses into ``weather_forecast``, listing the bad ones in ``bad_forecasts``."""
    store = Store(spark, out_dir)
    parsed = forecasts.stage_forecasts(read_table(spark, data_dir, "weather_payloads"))
    entries, bad = store.write_all(
        {
            "weather_forecast": forecasts.explode_forecast_entries(parsed),
            "bad_forecasts": forecasts.bad_forecasts(parsed),
        }
    )
    store.report("weather_forecast_ingest", bad_payloads=bad.count())
    return entries


def national_balance_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reshape the newest national electricity balance to one figure per metric and year, and store it."""
    store = Store(spark, out_dir)
    payloads = read_table(spark, data_dir, "national_payloads")
    balance, unusable = store.write_all(
        {
            "national_balance": national.national_balance(payloads),
            "bad_national_responses": national.find_invalid_responses(payloads),
        }
    )
    store.report("national_balance_ingest", responses_passed_over=unusable.count())
    return balance


def _build_annual_integration(
    store: Store, data_dir: str, lines: DataFrame
) -> DataFrame:
    spark, failures = store.spark, {}

    def tolerating_failure(step: Callable[..., DataFrame]) -> DataFrame | None:
        try:
            return step(spark, data_dir, store.root.path)
        except (PySparkException, Py4JJavaError) as error:
            failures[step.__name__] = str(error).partition("\n")[0]
            return None

    totals, balance, _ = run_concurrently(
        spark,
        lambda: _write_totals(store, lines),
        lambda: tolerating_failure(national_balance_ingest),
        lambda: tolerating_failure(weather_forecast_ingest),
    )
    if balance is None:
        balance = create_empty_df(spark, _OUTPUTS["national_balance"])
    annual, _ = store.write_all(
        {
            "annual": consumption.build_annual_table(totals, balance),
            "annual_by_metric": lambda: consumption.build_annual_table(
                totals, balance, consumption.get_metric_column_names(balance)
            ),
        }
    )
    store.report("annual_integration", success=not failures, failed_steps=failures)
    return annual


def annual_integration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the consumption, weather and national steps, and store each year's total beside the national figures.

    ``annual`` has fixed columns; ``annual_by_metric`` has one for each metric that the balance holds.
    If the weather or the national step fails, that is reported and the run goes on without it.
    """
    return _build_annual_integration(
        Store(spark, out_dir), data_dir, _read_meter_lines(spark, data_dir)
    )


def scan_and_integrate(store: Store, data_dir: str) -> None:
    """Do what ``anomaly_scan`` and ``annual_integration`` do, parsing the archive once for both."""
    lines = stage_meter_lines(read_table(store.spark, data_dir, "file_lines"))
    run_concurrently(
        store.spark,
        lambda: write_report(
            store,
            scan_meter_files(lines, read_table(store.spark, data_dir, "landed_files")),
        ),
        lambda: _build_annual_integration(store, data_dir, accepted(lines)),
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
) -> DataFrame:
    """Rebuild the dashboard's tables from the stored outputs, making any that lack, and return its headline.

    A range of days narrows the hourly and the monthly series, and nothing else.
    """
    store = Store(spark, out_dir)
    if not _has_integrated_outputs(store):
        if has_report(store):
            _build_annual_integration(
                store, data_dir, _read_meter_lines(spark, data_dir)
            )
        else:
            scan_and_integrate(store, data_dir)
    report = flatten_report(get_or_create_report(store, data_dir))
    totals, annual, weather = (
        _read_output_or_empty(store, name)
        for name in ("hourly_consumption", "annual", "weather_forecast")
    )
    shown = totals.filter(is_in_date_range("ts", first_day, last_day))
    headline, *_ = store.write_all(
        {
            "dashboard/headline": consumption.build_dashboard_summary(report, totals),
            "dashboard/hourly_series": shown,
            "dashboard/monthly_series": lambda: consumption.compute_zero_filled_monthly_totals(
                shown
            ),
            "dashboard/anomaly_type_counts": type_counts(report),
            "dashboard/node_details": report,
            "dashboard/national_context": annual.withColumn(
                "share_pct", consumption.national_share_pct()
            ),
            "dashboard/weather": weather.select(
                "area", "payload_id", "time_utc", "air_temp_c", "wind_speed_ms"
            ),
        }
    )
    return headline


def output_null_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the missing values in each column of the stored annual and hourly outputs."""
    store = Store(spark, out_dir)
    if not _has_integrated_outputs(store):
        _build_annual_integration(store, data_dir, _read_meter_lines(spark, data_dir))
    return profile_nulls(
        {
            "annual": _read_output_or_empty(store, "annual"),
            "hourly": _read_output_or_empty(store, "hourly_consumption"),
        }
    )


def monthly_consumption(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the grid's energy and number of distinct reading times for each month that has any."""
    return Store(spark, out_dir).write(
        "monthly_consumption",
        consumption.compute_monthly_totals(_compute_totals(spark, data_dir)),
    )


def monthly_totals_in_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str = "2021-02-10",
    last_day: date | str = "2022-11-20",
) -> DataFrame:
    """Give monthly grid consumption within a range of whole days, with empty months shown as zero."""
    return consumption.compute_zero_filled_monthly_totals(
        _compute_totals(spark, data_dir).filter(
            is_in_date_range("ts", first_day, last_day)
        )
    )


def calendar_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the grid-wide series for missing days."""
    return consumption.compute_daily_completeness(_compute_totals(spark, data_dir))


def grid_peak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the grid's peak and mean total, its number of nodes and the dates covered."""
    return consumption.summarize_peak(
        consumption.compute_time_and_node_totals(_read_meter_lines(spark, data_dir))
    )


def national_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the metered nodes' yearly consumption in proportion to national net consumption."""
    balance = national.national_balance(
        read_table(spark, data_dir, "national_payloads")
    )
    return consumption.compute_national_share(
        consumption.build_annual_table(_compute_totals(spark, data_dir), balance)
    )
