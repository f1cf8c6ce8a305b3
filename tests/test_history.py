"""Hand-computed test cases for backfills, re-downloads and billing corrections. The malformed files are synthetic."""

import math

import pytest
from pyspark.sql.functions import spark_partition_id

from meterloom import session
from meterloom.jobs import cleaning, history, landing
from meterloom.operators.joins import size_in_bytes
from meterloom.plans.backfill import build_missing_hour_rows
from meterloom.sources.standing import IncrementalTable
from meterloom.sources.tables import read_table
from tests.event_log import capture_executed_plans, measure_max_task_rows
from tests.faults import SimulatedCrash, stopping_at
from tests.tables import (
    make_archive_tables,
    at,
    feed_rows,
    make_forecast_body,
    append_to_table,
    make_meter_file,
    collect_sorted_rows,
    read_stored_rows,
    summary,
    write_tables,
)


def test_feed_takes_precedence_over_archive_regardless_of_load_order(
    spark, tables, out_dir
):
    lines = [*make_meter_file("other", [1, 2, None]), "n;01.01.2024;-0,5", "n;never;1"]
    readings = feed_rows(
        [("n", 1, 5.0), ("n", 1, math.nan), ("N", 0, 7.0), (None, 0, 1.0)]
    )
    data_dir = tables(readings=readings, **make_archive_tables({"n.txt": lines}))
    history.meter_history_backfill(spark, data_dir, out_dir, "feed")
    with stopping_at(IncrementalTable, "_publish"), pytest.raises(SimulatedCrash):
        history.meter_history_backfill(spark, data_dir, out_dir, "archive")
    assert collect_sorted_rows(
        history.meter_history_backfill(spark, data_dir, out_dir)
    ) == [
        ("N", at(0), 7, "feed", 0, 1),
        ("n", at(0), 0.5, "archive", 2, 0),
        ("n", at(1), None, "feed", 1, 2),
        ("n", at(2), None, "archive", 1, 0),
    ]
    source_stats = summary(out_dir, "meter_history_backfill")["sources"]
    assert [
        (stats["source"], stats["rows"], stats["nodes"]) for stats in source_stats
    ] == [("archive", 2, 1), ("feed", 2, 2)]
    assert read_stored_rows(out_dir, "meter_history_rejects/lines", "line") == [
        ("n;never;1",)
    ]
    assert read_stored_rows(
        out_dir, "meter_history_rejects/readings", "reading_id"
    ) == [(4,)]


def test_incremental_load_updates_only_its_own_source_and_timestamps(
    spark, tmp_path, out_dir
):
    readings = feed_rows(
        [("n", 0, 5.0), ("n", 1, 6.0), ("", 0, 7.0), (None, 0, 1.0)]
    ) + [(9, "n", None, 1.0, at(0))]
    files = {
        "n.txt": make_meter_file("n", [1, 2, 3, 4]),
        ".txt": make_meter_file("", [8]),
    }
    initial_dir = write_tables(
        tmp_path / "first", readings=readings * 2, **make_archive_tables(files)
    )
    incremental_dir = write_tables(
        tmp_path / "later",
        readings=feed_rows([("n", 1, None), ("n", 800, 9.0), (None, 0, 1.0)]),
        **make_archive_tables(
            {"n.txt": make_meter_file("n", [None], at(2)) + ["n;01.01.2024;1"] * 2}
        ),
    )
    for data_dir in (
        initial_dir,
        incremental_dir,
        incremental_dir,
        write_tables(tmp_path / "empty"),
    ):
        result_df = history.meter_history_backfill(spark, data_dir, out_dir)
    assert result_df.sparkSession is spark
    assert collect_sorted_rows(result_df) == [
        ("", at(0), 7, "feed", 1, 2),
        ("n", at(0), 5, "feed", 2, 2),
        ("n", at(1), None, "feed", 1, 1),
        ("n", at(2), None, "archive", 1, 0),
        ("n", at(3), 4, "archive", 1, 0),
        ("n", at(800), 9, "feed", 0, 1),
    ]


def test_history_merge_does_not_reaggregate_rows(spark, tables, out_dir, tmp_path):
    data_dir = tables(
        readings=feed_rows([("n", 0, 5.0)]),
        **make_archive_tables({"n.txt": make_meter_file("n", [1, 2])}),
    )
    history.meter_history_backfill(spark, data_dir, out_dir, "archive")
    plans = capture_executed_plans(
        spark,
        tmp_path,
        lambda: history.meter_history_backfill(spark, data_dir, out_dir, "feed"),
    )
    [merge_plan] = [plan for plan in plans if "REBALANCE" in plan]
    assert "Aggregate" not in merge_plan


def test_task_size_stays_bounded_for_large_history(
    spark, configure, data_dir, out_dir, tmp_path, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    rows = feed_rows(
        (f"n{node}", hour, float(hour)) for hour in range(300) for node in range(20)
    )
    for offset in range(0, len(rows), 300):
        append_to_table(data_dir, "readings", rows[offset : offset + 300])
    feed_bytes = size_in_bytes(read_table(spark, data_dir, "readings"))
    monkeypatch.setattr(session, "_PARQUET_BYTES_PER_TASK", feed_bytes // 40)

    def load_twice():
        for _ in range(2):
            history.meter_history_backfill(spark, data_dir, out_dir, "feed")

    assert measure_max_task_rows(spark, tmp_path, load_twice) < len(rows) / 4


def test_with_bounded_tasks_keeps_smaller_limits_and_does_not_mutate_session(
    spark, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    original_conf = spark.conf.getAll
    small_conf, large_conf = (
        session.with_bounded_tasks(spark, size).conf for size in (0, 1 << 33)
    )
    assert small_conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
    assert small_conf.get("spark.sql.shuffle.partitions") == spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    assert large_conf.get("spark.sql.shuffle.partitions") == "1024"
    assert spark.conf.getAll == original_conf


def test_observations_overwrite_forecasts_but_stale_forecasts_do_not(
    spark, tmp_path, out_dir
):
    def make_forecast(temperature_by_time):
        return make_forecast_body(
            {
                f"2024-01-01T{time}:00Z": {"air_temperature": value}
                for time, value in temperature_by_time.items()
            }
        )

    newer_payloads = [
        (
            1,
            7,
            at(-1),
            make_forecast({"00:00": 1, "01:00": 2, "02:00": None, "02:30": 9}),
        )
    ]
    history.weather_backfill(
        spark,
        write_tables(tmp_path / "first", weather_payloads=newer_payloads),
        out_dir,
    )
    incremental_dir = write_tables(
        tmp_path / "second",
        weather_payloads=[
            (2, 7, at(-2), make_forecast({"01:00": 20})),
            (3, 7, at(0), "<html>"),
        ],
        weather_history=[(7, at(0), None, 3.0), (7, at(1), math.nan), (7, at(3), 4.0)]
        * 2,
    )
    assert [
        row[1:6]
        for row in collect_sorted_rows(
            history.weather_backfill(spark, incremental_dir, out_dir)
        )
    ] == [
        (at(0), "observed", None, None, 3),
        (at(1), "forecast", 1, 2, None),
        (at(2), "missing", None, None, None),
        (at(3), "observed", None, 4, None),
    ]
    assert summary(out_dir, "weather_backfill") == {"bad_payloads": 1}


def test_missing_weather_hours_are_distributed_across_partitions(spark, tables):
    data_dir = tables(
        weather_history=[
            (area, at(hour), 1.0) for area in (1, 2) for hour in (0, 10_001)
        ]
    )
    missing_df = build_missing_hour_rows(read_table(spark, data_dir, "weather_history"))
    rows_per_partition = [
        count for _, count in missing_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(rows_per_partition) < 20_000 / 4
    assert sum(rows_per_partition) == 20_000


def test_weather_series_is_contiguous_across_days_months_and_loads(
    spark, tmp_path, out_dir
):
    loads = [{1: [5, 7, 23, 24, 100], 2: [47]}, {1: [-800, 6], 2: [48, 1500], 3: [0]}]
    for i, load in enumerate(loads):
        rows = [(area, at(hour), 1.0) for area, hours in load.items() for hour in hours]
        series_df = history.weather_backfill(
            spark, write_tables(tmp_path / str(i), weather_history=rows), out_dir
        )
    observed_hours = {
        area: [hour for load in loads for hour in load.get(area, [])]
        for area in (1, 2, 3)
    }
    assert collect_sorted_rows(series_df, "area", "time_utc", "origin") == [
        (area, at(hour), "observed" if hour in hours else "missing")
        for area, hours in observed_hours.items()
        for hour in range(min(hours), max(hours) + 1)
    ]


def test_redownloaded_file_is_fully_replaced_even_after_crash(spark, tmp_path, out_dir):
    original_files = {
        "page.txt": ["<html>"],
        "long.txt": make_meter_file("long", [1, -2, 3]),
        "kept.csv": ["a"],
        "gone.csv": ["b"],
    }
    updated_files = {
        "page.txt": ["h", "p;01.01.2024;1"],
        "long.txt": ["h"],
        "gone.csv": [],
    }
    first_dir, second_dir = (
        write_tables(tmp_path / str(i), **make_archive_tables(files))
        for i, files in enumerate([original_files, updated_files])
    )
    landing.take_in_download(spark, first_dir, out_dir, 1)
    with stopping_at(IncrementalTable, "upsert"), pytest.raises(SimulatedCrash):
        landing.take_in_download(spark, second_dir, out_dir, 2)
    for data_dir, download_id in (second_dir, 2), (second_dir, 2), (first_dir, 1):
        assert [
            row[:7]
            for row in collect_sorted_rows(
                landing.take_in_download(spark, data_dir, out_dir, download_id)
            )
        ] == [
            ("gone.csv", 2, 0, 0, None, None, None),
            ("kept.csv", 1, 1, 2, None, None, None),
            ("long.txt", 2, 1, 2, "ANOMALY", "ERROR", None),
            ("page.txt", 2, 2, 17, "ERROR", "OK", 1),
        ]
    assert read_stored_rows(out_dir, "archive_lines", "line") == [
        ("a",),
        ("h",),
        ("h",),
        ("p;01.01.2024;1",),
    ]


def test_invoiced_totals_are_frozen_at_month_close(spark, tables, out_dir):
    # December closes at hour 0. The 17 kWh reading is a spike at close, but not after January adds more such values.
    december_points = [
        *(("level", hour - 30, 1.0) for hour in range(15)),
        ("level", -2, 17.0),
        ("fixed", -9, 5.0005),
    ]
    data_dir = tables(readings=feed_rows([*december_points, ("same", -3, 2.0)]))
    assert (
        collect_sorted_rows(cleaning.billing_adjustments(spark, data_dir, out_dir))
        == []
    )

    late_rows = [
        (50, "fixed", at(-9), 3.0, at(0)),
        (51, "late", at(-1), 4.0, at(5)),
        (52, "late", at(-2), None, at(5)),
    ]
    append_to_table(
        data_dir,
        "readings",
        [
            *late_rows,
            *late_rows,
            *((60 + hour, "level", at(hour), 17.0, at(9)) for hour in range(3)),
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            cleaning.billing_adjustments(spark, data_dir, out_dir)
        ) == [
            ("fixed", "2023-12", 5, 3, -2, "credit", 1),
            ("late", "2023-12", 0, 4, 4, "charge", 2),
            ("level", "2023-12", 15, 32, 17, "charge", 0),
            ("same", "2023-12", 2, 2, 0, "none", 0),
        ]
    assert read_stored_rows(out_dir, "billing_adjustments", "adjustment_kwh") == [
        (-2,),
        (4,),
        (17,),
    ]
