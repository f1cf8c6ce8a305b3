"""Daily jobs produce the same tables across full runs, incremental runs, reruns and crash recovery."""

from datetime import date

import pytest

from meterloom.jobs import scan, scan_sql, scheduled, scheduled_sql
from meterloom.sources.standing import IncrementalTable
from tests.comparison import assert_same_rows, run_sql
from tests.faults import SimulatedCrash, stopping_at
from tests.tables import (
    make_archive_tables,
    at,
    append_to_table,
    make_meter_file,
    collect_sorted_rows,
    list_stored_files,
    read_stored_rows,
)


def test_merge_handles_out_of_order_runs_reruns_and_crashes(spark, rough_dir, out_dir):
    def merge(first_date, last_date):
        return scheduled.reading_corrections_merge(
            spark, rough_dir, out_dir, first_date, last_date
        )

    merge("2024-04-01", None)
    with stopping_at(IncrementalTable, "_publish"), pytest.raises(SimulatedCrash):
        merge(None, "2024-03-20")
    merge(None, "2024-03-20")
    current_df = merge("2024-03-21", "2024-04-03")
    assert_same_rows(
        current_df.toArrow(),
        run_sql(rough_dir, scheduled_sql.READING_CORRECTIONS_MERGE),
    )
    null_key_rows = run_sql(
        rough_dir,
        "SELECT reading_id FROM readings WHERE node IS NULL OR ts IS NULL ORDER BY ALL",
    )
    assert read_stored_rows(out_dir, "unplaced_readings", "reading_id") == list(
        zip(null_key_rows["reading_id"].to_pylist())
    )


def test_daily_merge_rewrites_only_affected_partitions(spark, tables, out_dir):
    data_dir = tables(
        readings=[(day, "n", at(24 * day), 1.0, at(24 * day)) for day in range(3)]
    )
    scheduled.reading_corrections_merge(spark, data_dir, out_dir)
    files_before = list_stored_files(out_dir, "current_readings")
    append_to_table(data_dir, "readings", [(9, "n", at(24), 2.0, at(80))])
    scheduled.reading_corrections_merge(
        spark, data_dir, out_dir, "2024-01-04", "2024-01-04"
    )
    assert {
        file.parts[-3]
        for file in list_stored_files(out_dir, "current_readings") - files_before
    } == {"day=2024-01-02"}


def test_quality_run_with_late_arriving_rows_matches_full_recompute(
    spark, tables, tmp_path, out_dir
):
    on_time_rows = [
        (1, "n", at(-5), 1.0, at(-5)),
        (2, "n", at(22), 1.0, at(22)),
        (4, "n", at(24), 1.0, at(24.1)),
    ]
    data_dir = tables(readings=[*on_time_rows, (5, "quiet", at(-30), 1.0, at(-30))])
    scheduled.daily_quality_run(spark, data_dir, out_dir, "2024-01-02")
    append_to_table(
        data_dir,
        "readings",
        [
            (3, "n", at(23), -1.0, at(23.9)),
            (6, "quiet", at(-28), 1.0, at(1)),
            on_time_rows[1],
        ],
    )
    with stopping_at(
        IncrementalTable, "replace", lambda table, *_: table.name == "standing_quality"
    ), pytest.raises(SimulatedCrash):
        scheduled.daily_quality_run(spark, data_dir, out_dir, "2024-01-02")
    runs = collect_sorted_rows(
        scheduled.daily_quality_run(spark, data_dir, out_dir, "2024-01-03")
    )

    fresh_dir = str(tmp_path / "fresh")
    assert runs == collect_sorted_rows(
        scheduled.daily_quality_run(spark, data_dir, fresh_dir)
    )
    assert runs[-1] == (date(2024, 1, 2), "n", 1, 0, 0, 26, 0, False)
    for table_name in "standing_quality", "quality_alerts":
        assert read_stored_rows(out_dir, table_name) == read_stored_rows(
            fresh_dir, table_name
        )


def test_quality_run_backfills_and_resumes_after_crash(spark, rough_dir, out_dir):
    def is_last_write(table: IncrementalTable, *_) -> bool:
        return table.name == "checked_files"

    scheduled.daily_quality_run(spark, rough_dir, out_dir, "2024-03-20")
    with stopping_at(IncrementalTable, "replace", is_last_write), pytest.raises(
        SimulatedCrash
    ):
        scheduled.daily_quality_run(spark, rough_dir, out_dir, "2024-04-01")
    scheduled.daily_quality_run(spark, rough_dir, out_dir)
    runs_df = scheduled.daily_quality_run(spark, rough_dir, out_dir)
    assert_same_rows(
        runs_df.toArrow(), run_sql(rough_dir, scheduled_sql.DAILY_QUALITY_RUN)
    )
    alerts = read_stored_rows(out_dir, "quality_alerts", "run_date", "node")
    assert alerts == collect_sorted_rows(runs_df.filter("alert"), "run_date", "node")


def test_late_reading_closes_gap_without_changing_earlier_run(spark, tables, out_dir):
    data_dir = tables(
        readings=[(1, "n", at(0), 1.0, at(1)), (2, "n", at(3), 1.0, at(4))]
    )
    scheduled.daily_quality_run(spark, data_dir, out_dir, date(2024, 1, 1))
    append_to_table(
        data_dir,
        "readings",
        [(3, "n", at(1.5), 1.0, at(30)), (4, "n", at(3), 2.0, at(30))],
    )
    assert collect_sorted_rows(
        scheduled.daily_quality_run(spark, data_dir, out_dir, date(2024, 1, 2))
    ) == [
        (date(2024, 1, 1), "n", 2, 0, 0, 2, 2, True),
        (date(2024, 1, 2), "n", 2, 2, 0, 1, -1, False),
    ]


def test_rerun_after_partial_day_picks_up_later_readings(spark, tables, out_dir):
    data_dir = tables(
        readings=[(1, "n", at(23), 1.0, at(23.5)), (2, "n", at(25), 1.0, at(26))]
    )
    scheduled.daily_quality_run(spark, data_dir, out_dir)
    assert read_stored_rows(out_dir, "quality_alerts", "run_date") == [
        (date(2024, 1, 2),)
    ]

    append_to_table(data_dir, "readings", [(3, "n", at(24), 1.0, at(40))])
    runs_df = scheduled.daily_quality_run(spark, data_dir, out_dir)
    assert collect_sorted_rows(runs_df, "new_messages", "missing_hours") == [
        (1, 0),
        (2, 0),
    ]
    assert read_stored_rows(out_dir, "quality_alerts") == []
    assert read_stored_rows(out_dir, "standing_quality", "run_date", "messages") == [
        (date(2024, 1, 2), 3)
    ]


def test_incremental_scan_matches_full_scan(spark, rough_dir, out_dir):
    assert collect_sorted_rows(
        scan.incremental_anomaly_scan(spark, rough_dir, out_dir, "2023-09-01"),
        "run_date",
    ) == [(date(2023, 9, 1),)]
    with stopping_at(IncrementalTable, "_publish"), pytest.raises(SimulatedCrash):
        scan.incremental_anomaly_scan(spark, rough_dir, out_dir, "2023-09-02")
    runs_df = scan.incremental_anomaly_scan(spark, rough_dir, out_dir)
    assert_same_rows(
        runs_df.toArrow(), run_sql(rough_dir, scan_sql.INCREMENTAL_ANOMALY_SCAN)
    )


def test_incremental_scan_skips_processed_files(spark, tables, out_dir):
    data_dir = tables(**make_archive_tables({"n.txt": make_meter_file("n", [1, 2])}))
    scan.incremental_anomaly_scan(spark, data_dir, out_dir)
    append_to_table(data_dir, "file_lines", [("n.txt", 9, "n;05.01.2024;-1")])
    assert collect_sorted_rows(
        scan.incremental_anomaly_scan(spark, data_dir, out_dir)
    ) == [(date(2024, 1, 1), 1, 0, 1, 0, 0)]
