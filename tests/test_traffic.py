"""Test the total rows each job reads and shuffles across its Spark jobs, with automatic broadcast joins disabled."""

from functools import partial

import pytest

from meterloom.jobs import archive, cleaning, grid, integration, live, quality, scan
from meterloom.operators.joins import size_in_bytes
from meterloom.sources.tables import read_table
from tests.event_log import capture_executed_plans, measure_io
from tests.tables import at, feed_rows, append_to_table, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def traffic(spark, configure, tmp_path_factory):
    """Return a function that runs a job to completion and returns its read and shuffle row counts."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def measure_job(job, data_dir, table=None):
        def action():
            job(spark, data_dir).write.format("noop").mode("overwrite").save()

        return measure_io(spark, tmp_path_factory.mktemp("events"), action, table)

    return measure_job


@pytest.fixture
def sample(samples):
    return str(samples / "sf0.01")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (cleaning.node_daily_series, "readings"),
        (cleaning.regulatory_export, "readings"),
        (scan.anomaly_scan, "file_lines"),
        (integration.dashboard_refresh, "file_lines"),
        (archive.meter_file_ingest, "file_lines"),
        (live.stream_file_ingest, "file_lines"),
        (integration.weather_forecast_ingest, "weather_payloads"),
    ],
)
def test_input_is_read_once(spark, traffic, sample, job, table):
    assert traffic(job, sample, table).read == read_table(spark, sample, table).count()


def test_read_and_shuffle_counts_are_bounded_by_input_size(spark, traffic, sample):
    reading_count, event_count = (
        read_table(spark, sample, name).count() for name in ("readings", "grid_states")
    )
    # The feed is read once. The export, which includes missing hours, is read twice: for validation and as the result.
    assert traffic(cleaning.regulatory_export, sample).read < 3.5 * reading_count
    assert traffic(quality.duplicate_readings, sample).shuffled < 1.1 * reading_count
    assert (
        traffic(grid.voltage_band_violations, sample).shuffled
        < 4 * event_count + 0.1 * reading_count
    )


@pytest.fixture
def metered(tables):
    """Create ten metering points with 240 hourly readings each."""
    nodes = [f"n{i}" for i in range(10)]
    return tables(
        readings=feed_rows(
            (node, hour, float(hour % 100)) for node in nodes for hour in range(240)
        ),
        node_registry=[{"node": node} for node in nodes],
        buses=[{"bus_i": node, "bus_area": 1} for node in nodes],
    )


@pytest.mark.parametrize(
    "job", [cleaning.regulatory_export, cleaning.regulator_submission]
)
def test_individual_flagged_readings_are_shuffled_only_for_deduplication(
    traffic, metered, job
):
    assert traffic(job, metered).shuffled < 2.5 * 2400


def test_submission_writes_monthly_partitions_without_sorting(spark, metered, tmp_path):
    plans = capture_executed_plans(
        spark, tmp_path, lambda: cleaning.regulator_submission(spark, metered)
    )
    [write_plan] = [plan for plan in plans if "submission/records" in plan]
    assert "Sort" not in write_plan


def test_submission_partition_count_scales_with_input_size(spark, metered, monkeypatch):
    monkeypatch.setattr(
        cleaning,
        "_BYTES_PER_TASK",
        size_in_bytes(read_table(spark, metered, "readings")) // 100,
    )
    readings_df = read_table(
        cleaning._create_submission_session(spark, metered), metered, "readings"
    )
    assert readings_df.rdd.getNumPartitions() >= 25
    assert readings_df.repartition("node").rdd.getNumPartitions() >= 100


def test_fifty_year_gap_is_not_exploded_into_hourly_rows(traffic, tables):
    data_dir = tables(readings=feed_rows([("n", -438_000, 1.0), ("n", 0, 1.0)]))
    assert traffic(quality.gap_intervals, data_dir).shuffled < 20


@pytest.mark.parametrize(
    "job",
    [
        live.stream_hourly_totals,
        live.stream_deduplicate,
        live.stream_zero_run_alerts,
        live.stream_outage_confirmation,
    ],
)
def test_micro_batch_shuffles_new_rows_instead_of_entire_days(
    spark, traffic, tables, out_dir, job
):
    n_nodes = 100
    data_dir = tables()
    run_job = partial(job, out_dir=out_dir)
    rows = feed_rows(
        (f"n{node}", hour, float(node)) for hour in range(48) for node in range(n_nodes)
    )
    for hour in range(47):
        append_to_table(
            data_dir, "readings", rows[hour * n_nodes : (hour + 1) * n_nodes]
        )
    append_to_table(
        data_dir,
        "grid_states",
        [(i, f"n{i}", at(30), 0.0, False, at(30)) for i in range(n_nodes)],
    )
    run_job(spark, data_dir)
    append_to_table(
        data_dir, "readings", [*rows[-n_nodes:], (10_000, "n5", at(3), 9.0, at(47))]
    )
    assert traffic(run_job, data_dir).shuffled < 15 * n_nodes


def test_deduplication_reads_batch_of_new_days_once_per_output_table(
    traffic, data_dir, out_dir
):
    run_job = partial(live.stream_deduplicate, out_dir=out_dir)
    rows = feed_rows(
        (f"n{node}", hour, 1.0) for hour in range(48) for node in range(10)
    )
    for stored_count in 240, 480:
        append_to_table(data_dir, "readings", rows[stored_count - 240 : stored_count])
        # Materializing the result also reads all stored rows.
        assert traffic(run_job, data_dir).read == 2 * 240 + stored_count


@pytest.fixture
def signalled(tables):
    """Create four days of hourly readings for ten nodes, each with an outage signal on the last day."""
    return tables(
        readings=feed_rows(
            (f"n{node}", hour, 1.0) for hour in range(96) for node in range(10)
        ),
        grid_states=[
            (node, f"n{node}", at(80), 0.0, False, at(80)) for node in range(10)
        ],
    )


@pytest.mark.parametrize(("table", "rows"), [("readings", 960), ("grid_states", 10)])
def test_outage_confirmation_reads_each_source_once_for_new_signals(
    traffic, signalled, table, rows
):
    assert traffic(live.stream_outage_confirmation, signalled, table).read == rows


def test_outage_confirmation_update_skips_days_before_signal(
    spark, traffic, signalled, out_dir
):
    run_job = partial(live.stream_outage_confirmation, out_dir=out_dir)
    run_job(spark, signalled)
    append_to_table(signalled, "readings", [(10_000, "n0", at(80.5), 1.0, at(96))])
    assert traffic(run_job, signalled).read < 2 * 240
    assert collect_sorted_rows(run_job(spark, signalled), "readings") == [(2,)] * 9 + [
        (3,)
    ]


def test_micro_batch_extends_zero_run_without_rescanning_history(
    spark, traffic, tables, out_dir
):
    n_hours = 30 * 24
    run_job = partial(live.stream_zero_run_alerts, out_dir=out_dir)
    data_dir = tables(
        readings=feed_rows(("vacant", hour, 0.0) for hour in range(n_hours))
    )
    run_job(spark, data_dir)
    append_to_table(
        data_dir, "readings", [(10_000, "vacant", at(n_hours), 0.0, at(n_hours))]
    )
    assert traffic(run_job, data_dir).read < n_hours / 10
    assert collect_sorted_rows(run_job(spark, data_dir)) == [
        ("vacant", at(0), at(6), at(n_hours), n_hours + 1, True)
    ]
