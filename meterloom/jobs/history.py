"""Jobs that backfill a stored time series from multiple sources. Use the same ``out_dir`` for every run."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.clock import year_month
from meterloom.operators.joins import size_in_bytes, union_tables
from meterloom.plans import backfill
from meterloom.rules import InvalidParameterError
from meterloom.session import with_bounded_tasks
from meterloom.sources import forecasts, meter_files
from meterloom.sources.feed import has_node_and_time
from meterloom.sources.standing import IncrementalTable
from meterloom.sources.store import Store, create_empty_df
from meterloom.sources.tables import read_table


def _read_archive_history(store: Store, data_dir: str) -> DataFrame:
    lines = meter_files.stage_meter_lines(
        read_table(store.spark, data_dir, "file_lines")
    )
    store.write("meter_history_rejects/lines", meter_files.rejected(lines))
    return backfill.build_archive_history(meter_files.accepted(lines))


def _read_feed_history(store: Store, data_dir: str) -> DataFrame:
    readings = read_table(store.spark, data_dir, "readings")
    store.write("meter_history_rejects/readings", readings.filter(~has_node_and_time()))
    return backfill.build_feed_history(readings)


_LOADS = {"archive": _read_archive_history, "feed": _read_feed_history}
_INPUTS = {"archive": "file_lines", "feed": "readings"}


def _history_table(store: Store) -> IncrementalTable:
    return IncrementalTable(
        store, "meter_history", backfill.HISTORY_SCHEMA, "month", year_month("ts")
    )


def _load_history(store: Store, data_dir: str, source_names: list[str]) -> None:
    spark, table = store.spark, _history_table(store)
    for name in source_names:
        updates = union_tables(
            create_empty_df(spark, backfill.HISTORY_SCHEMA),
            _LOADS[name](store, data_dir),
        )
        table.merge(updates, backfill.merge_history)


def meter_history_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Merge the archive and the live feed into one history per node, for planning and forecasting.

    Each source is loaded separately; set ``source`` to 'archive' or 'feed' to load only one. The feed takes
    precedence when both have the same node and timestamp. Rejected rows are written to ``meter_history_rejects``.
    """
    if source not in (None, *_LOADS):
        raise InvalidParameterError(f"The source must be one of: {', '.join(_LOADS)}.")
    store = Store(spark, out_dir)
    table = _history_table(store)
    source_names = [source] if source else list(_LOADS)
    inputs = [
        table.read(),
        *(read_table(spark, data_dir, _INPUTS[name]) for name in source_names),
    ]
    session = with_bounded_tasks(spark, sum(map(size_in_bytes, inputs)))
    _load_history(Store(session, store.root.path), data_dir, source_names)
    history = backfill.resolve_history(table.read())
    source_summaries = sorted(backfill.summarize_sources(history).collect())
    store.report(
        "meter_history_backfill", sources=[row.asDict() for row in source_summaries]
    )
    return history


def weather_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a gap-free hourly weather series per area, replacing forecasts with observations as they arrive.

    A forecast never overwrites an observation or a newer forecast. Invalid responses are recorded without
    failing the run.
    """
    store = Store(spark, out_dir)
    table = IncrementalTable(
        store,
        "weather_series",
        backfill.WEATHER_SCHEMA,
        "month",
        year_month("time_utc"),
    )
    parsed = forecasts.stage_forecasts(read_table(spark, data_dir, "weather_payloads"))
    entries = forecasts.explode_forecast_entries(parsed, "fetched_at")
    candidates = backfill.get_weather_candidates(
        read_table(spark, data_dir, "weather_history"), entries
    )
    placeholders = backfill.build_missing_hour_rows(
        union_tables(candidates, table.read())
    )
    table.merge(backfill.best_weather(candidates, placeholders), backfill.best_weather)
    invalid_payloads = store.write(
        "weather_series_bad_forecasts", forecasts.bad_forecasts(parsed)
    )
    store.report("weather_backfill", bad_payloads=invalid_payloads.count())
    return table.read().drop("fetched_at", "position")
