"""Test that streaming jobs alert on time and that batching, arrival order and crashes do not affect their results."""

from datetime import datetime
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from meterloom.jobs import live
from meterloom.jobs.catalog import discover_jobs
from meterloom.session import run_concurrently
from meterloom.sources.folders import ScratchFolder
from meterloom.streaming.runner import TriggerConfig
from tests.comparison import assert_same_rows, run_sql, load_reference_sql
from tests.faults import stopping_at
from tests.rough_grid import generate_dirty_grid_data
from tests.tables import (
    make_archive_tables,
    at,
    feed_rows,
    hourly_readings,
    append_to_table,
    collect_sorted_rows,
    read_stored_rows,
)

STREAMED_TABLES = ("readings", "grid_states", "file_lines")


@pytest.fixture(scope="module")
def deliveries():
    """Split each table into three batches: older rows, newer rows, and a random sample of late-arriving rows."""
    rng = Random(5)
    grid = generate_dirty_grid_data(seed=3)
    batches = [{name: [] for name in STREAMED_TABLES} for _ in range(3)]
    for name in STREAMED_TABLES:
        for row_index, row in enumerate(grid[name]):
            batches[
                2 if rng.random() < 0.25 else int(row_index > 0.8 * len(grid[name]))
            ][name].append(row)
    return batches


@pytest.fixture(scope="module")
def after_a_crash(spark, deliveries, tmp_path_factory):
    """Return each streaming job's result and input directory after three batches, with a crash during the second."""
    jobs = discover_jobs(live)
    data_dirs = {name: str(tmp_path_factory.mktemp(name)) for name in jobs}
    out_dir = str(tmp_path_factory.mktemp("live"))

    def append_and_run(job: str, batch_index: int) -> DataFrame:
        for table, rows in deliveries[batch_index].items():
            append_to_table(data_dirs[job], table, rows)
        return jobs[job](spark, data_dirs[job], out_dir)

    def append_and_expect_crash(job: str) -> None:
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            append_and_run(job, 1)

    run_concurrently(spark, *(partial(append_and_run, job, 0) for job in jobs))
    # Scratch cleanup is the last step of a batch, so this crash occurs after its writes but before its commit.
    with stopping_at(
        ScratchFolder, "remove", lambda folder: not folder.path.startswith(out_dir)
    ):
        run_concurrently(
            spark, *(partial(append_and_expect_crash, job) for job in jobs)
        )
    results = run_concurrently(
        spark, *(partial(append_and_run, job, 2) for job in jobs)
    )
    return {
        job: (result.toArrow(), data_dirs[job]) for job, result in zip(jobs, results)
    }


@pytest.mark.parametrize("job", discover_jobs(live))
def test_streaming_result_matches_reference_sql_after_crash_recovery(
    after_a_crash, job
):
    result, data_dir = after_a_crash[job]
    expected = run_sql(data_dir, load_reference_sql(job))
    if job == "stream_deduplicate":
        # When a reading is sent under several IDs, the first to arrive is kept, so IDs are not compared.
        result, expected = (
            table.select(["node", "ts", "kwh"]) for table in (result, expected)
        )
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


def test_silent_node_alert_is_opened_then_closed_then_retracted(spark, tables, out_dir):
    data_dir = tables(readings=hourly_readings(steady=[1] * 9, quiet=[1, 1]))
    assert collect_sorted_rows(live.stream_silent_nodes(spark, data_dir, out_dir)) == [
        ("quiet", at(1), None, 7)
    ]
    append_to_table(data_dir, "readings", [(50, "quiet", at(9.5), 1.0, at(10))])
    assert collect_sorted_rows(live.stream_silent_nodes(spark, data_dir, out_dir)) == [
        ("quiet", at(1), at(9.5), 8.5)
    ]
    append_to_table(data_dir, "readings", [(51, "quiet", at(7), 1.0, at(11))])
    assert collect_sorted_rows(live.stream_silent_nodes(spark, data_dir, out_dir)) == []


def test_zero_run_alert_fires_at_seventh_row_extends_and_is_retracted_by_correction(
    spark, tables, out_dir
):
    data_dir = tables(readings=hourly_readings(at(-7), n=[0] * 7))
    assert collect_sorted_rows(
        live.stream_zero_run_alerts(spark, data_dir, out_dir)
    ) == [("n", at(-7), at(-1), at(-1), 7, True)]
    append_to_table(
        data_dir,
        "readings",
        [(50, "n", at(0), 0.0, at(1)), (51, "n", at(1), 3.0, at(2))],
    )
    assert collect_sorted_rows(
        live.stream_zero_run_alerts(spark, data_dir, out_dir)
    ) == [("n", at(-7), at(-1), at(0), 8, False)]
    append_to_table(data_dir, "readings", [(52, "n", at(-3), 2.0, at(5))])
    assert (
        collect_sorted_rows(live.stream_zero_run_alerts(spark, data_dir, out_dir)) == []
    )


def test_zero_run_spans_multi_week_gap_and_is_split_by_out_of_order_reading(
    spark, tables, out_dir
):
    data_dir = tables(
        readings=hourly_readings(
            short=[1, 0, 0, 0, 0], long=[0] * 8, inner=[1, *[0] * 7, 1]
        )
    )
    inner_alert = ("inner", at(1), at(7), at(7), 7, False)

    def append_and_get_alerts(*rows):
        append_to_table(
            data_dir,
            "readings",
            [(100 + hour, node, at(hour), kwh, at(hour)) for node, hour, kwh in rows],
        )
        return sorted(
            collect_sorted_rows(live.stream_zero_run_alerts(spark, data_dir, out_dir))
        )

    assert append_and_get_alerts(("short", 30, 0.0)) == [
        inner_alert,
        ("long", at(0), at(6), at(7), 8, True),
    ]
    assert append_and_get_alerts(
        ("long", 2000, 5.0), *(("short", hour, 0.0) for hour in range(2000, 2003))
    ) == [
        inner_alert,
        ("long", at(0), at(6), at(7), 8, False),
        ("short", at(1), at(2001), at(2002), 8, True),
    ]
    assert append_and_get_alerts(("long", 1000, 0.0), ("short", 1000, 2.0)) == [
        inner_alert,
        ("long", at(0), at(6), at(1000), 9, False),
    ]


def test_on_time_correction_updates_total_and_late_correction_is_quarantined(
    spark, shared_dir, data_dir, out_dir
):
    append_to_table(
        data_dir, "readings", feed_rows([("a", 0, 1.0), ("b", 0, 2.0), (None, 0, 4.0)])
    )
    append_to_table(
        data_dir,
        "readings",
        [(50, "a", at(0), 10.0, at(48)), (51, "b", at(0), 20.0, at(48.01))],
    )
    scratch_before = set(shared_dir.glob("scratch-*"))
    assert collect_sorted_rows(
        live.stream_hourly_totals(
            spark, data_dir, out_dir, TriggerConfig(files_per_batch=1)
        )
    ) == [(at(0), 12, 2, 2)]
    quarantined_rows = read_stored_rows(
        out_dir, "stream_hourly_totals/set_aside", "reading_id", "reason"
    )
    assert quarantined_rows == [(3, "no_node_or_time"), (51, "late")]
    assert set(shared_dir.glob("scratch-*")) == scratch_before


def test_deduplication_handles_empty_invalid_and_duplicate_batches(
    spark, data_dir, out_dir
):
    # The meter clock that is off by centuries is synthetic.
    historic_ts = datetime(1582, 10, 10)
    invalid_rows = [
        (1, None, at(0), 1.0, at(0)),
        (2, "n", None, 1.0, at(0)),
        (3, "n", at(-99), 1.0, at(0)),
    ]
    null_received_at_row = (4, "n", at(200), 1.0, None)
    on_time_rows = [
        (5, "n", at(0), None, at(1)),
        (6, "", at(30), 2.0, at(29)),
        (7, "n", historic_ts, 3.0, historic_ts),
    ]
    for rows in [], [*invalid_rows, *invalid_rows, null_received_at_row]:
        append_to_table(data_dir, "readings", rows)
        assert (
            collect_sorted_rows(live.stream_deduplicate(spark, data_dir, out_dir)) == []
        )
    for _ in range(2):
        append_to_table(data_dir, "readings", on_time_rows * 2)
        assert collect_sorted_rows(
            live.stream_deduplicate(spark, data_dir, out_dir), "reading_id"
        ) == [(5,), (6,), (7,)]
    quarantined_rows = read_stored_rows(
        out_dir, "stream_deduplicate/set_aside", "reading_id", "reason"
    )
    assert quarantined_rows == sorted(
        [(1, "no_node_or_time"), (2, "no_node_or_time"), (3, "late")] * 2
    )


def test_outage_confirmation_handles_empty_invalid_and_duplicate_batches(
    spark, tables, out_dir
):
    data_dir = tables()

    def append_and_get_verdicts(**deliveries):
        for table, rows in deliveries.items():
            append_to_table(data_dir, table, rows * 2)
        return collect_sorted_rows(
            live.stream_outage_confirmation(spark, data_dir, out_dir),
            "event_id",
            "readings",
            "verdict",
        )

    def make_event(event_id, bus, ts, energized=False):
        return event_id, bus, ts, 0.0, energized, ts or at(0)

    assert append_and_get_verdicts() == []
    assert (
        append_and_get_verdicts(
            readings=feed_rows([("n", 24, 0.0), ("", 24, None), (None, 24, 1.0)])
        )
        == []
    )
    invalid_events = [
        make_event(7, None, at(23)),
        make_event(8, "n", None),
        make_event(9, "n", at(23), None),
    ]
    events = [
        make_event(1, "n", at(23)),
        make_event(2, "n", at(24.5)),
        make_event(3, "", at(23)),
        *invalid_events,
    ]
    for _ in range(2):
        assert append_and_get_verdicts(grid_states=events) == [
            (1, 1, "confirmed"),
            (2, 0, "silent"),
            (3, 1, "confirmed"),
        ]
    # The clock reset to the minimum date is synthetic.
    event_ts = at(23, datetime.min)
    reading_ts = at(24, datetime.min)
    readings = [
        (50, "n", at(25), 2.0, at(26)),
        (51, "n", at(25), 2.0, at(99)),
        (52, "m", reading_ts, 0.0, reading_ts),
    ]
    assert append_and_get_verdicts(
        readings=readings, grid_states=[make_event(4, "m", event_ts)]
    ) == [
        (1, 2, "contradicted"),
        (2, 1, "contradicted"),
        (3, 1, "confirmed"),
        (4, 1, "confirmed"),
    ]


def test_total_keeps_precision_after_extreme_value_is_corrected(
    spark, data_dir, out_dir
):
    # The meter error code (the maximum 32-bit float) is synthetic.
    append_to_table(
        data_dir,
        "readings",
        feed_rows([("a", 0, 3.4e38), ("b", 0, 2.5), ("c", 0, 0.25), ("a", 1, 1.0)]),
    )
    live.stream_hourly_totals(spark, data_dir, out_dir)
    append_to_table(
        data_dir,
        "readings",
        [(50, "a", at(0), 1.0, at(5)), (51, "b", at(1), 2.0, at(5))],
    )
    assert collect_sorted_rows(live.stream_hourly_totals(spark, data_dir, out_dir)) == [
        (at(0), 3.75, 3, 3),
        (at(1), 3, 2, 2),
    ]


def test_file_ingest_handles_file_split_across_batches(spark, tables, out_dir):
    # The malformed line is synthetic.
    data_dir = tables(
        **make_archive_tables({"n.txt": ["header", "n;01.01.2024;1,5", "n;never;1"]})
    )
    live.stream_file_ingest(spark, data_dir, out_dir)
    append_to_table(
        data_dir,
        "file_lines",
        [("n.txt", 4, " "), ("n.txt", 5, "n;01.01.2024 02:00;2")],
    )
    assert collect_sorted_rows(live.stream_file_ingest(spark, data_dir, out_dir)) == [
        ("n.txt", 2, 1, 1, 3.5, at(0), at(2))
    ]
    assert read_stored_rows(
        out_dir, "stream_file_ingest/meter_readings", "line_no"
    ) == [(2,), (5,)]
    assert read_stored_rows(
        out_dir, "stream_file_ingest/rejected_lines", "line_no"
    ) == [(3,)]
