"""Tests for live feed reports and scores, using hand-computed boundary and tie cases for each rule."""

import math
from datetime import date, datetime

from pytest import approx

from meterloom.jobs import cleaning, grid, live, quality, scan, scheduled
from meterloom.session import run_concurrently
from tests.tables import (
    make_archive_tables,
    at,
    feed_rows,
    hourly_readings,
    append_to_table,
    make_meter_file,
    collect_sorted_rows,
)

# The mean is 2 and the standard deviation is 4, so the last value has a z-score of 3.75.
VALUES_WITH_SPIKE = [1.0] * 15 + [17.0]


def test_only_null_and_non_finite_values_are_missing(spark, tables):
    values = [None, math.nan, -math.inf] + [0.0] * 13
    profile_df = quality.feed_null_profile(
        spark, tables(readings=feed_rows(("", 0, kwh) for kwh in values))
    )
    assert collect_sorted_rows(profile_df.filter("missing > 0")) == [
        ("readings", "kwh", 16, 3, 18.8)
    ]
    assert set(
        collect_sorted_rows(
            profile_df.filter("dataset <> 'readings'"), "row_count", "missing_pct"
        )
    ) == {(0, None)}


def test_gap_trend_warns_only_when_gap_follows_complete_month(spark, tables):
    data_dir = tables(
        readings=feed_rows(("n", hour, 1.0) for hour in (-2, -1, 744, 745.5))
    )
    assert collect_sorted_rows(quality.gap_trend(spark, data_dir)) == [
        ("n", "2023-12", 2, 0, None, False),
        ("n", "2024-01", 744, 744, 744, True),
        ("n", "2024-02", 2, 1, -743, False),
    ]
    assert collect_sorted_rows(
        quality.gap_intervals(spark, data_dir), "first_missing", "hours"
    ) == [(at(0), 744), (at(745), 1)]


def test_negatives_are_listed_even_if_corrected_but_classified_only_if_current(
    spark, tables
):
    home_points = [
        ("home", 0, -1.0),
        ("home", 0, 2.0),
        ("home", 1, -3.0),
        ("home", 2, -0.0),
        ("home", 3, -math.inf),
    ]
    rows = feed_rows([*home_points, ("solar", 0, -4.0), ("solar", 5, -1.0)])
    data_dir = tables(
        readings=[*rows, rows[0]],
        node_registry=[{"node": "solar", "prosumer": True}, {"node": "home"}],
    )
    negative_rows = collect_sorted_rows(
        quality.negative_readings(spark, data_dir),
        "reading_id",
        "copies",
        "node_negatives",
    )
    assert negative_rows == [(1, 2, 3), (3, 1, 3), (6, 1, 2), (7, 1, 2)]
    assert collect_sorted_rows(quality.negative_sign_classes(spark, data_dir)) == [
        ("home", "consumption", 1, 2, at(0), at(0)),
        ("home", "invalid_negative", 1, -3, at(1), at(1)),
        ("home", "no_value", 1, 0, at(3), at(3)),
        ("home", "zero", 1, 0, at(2), at(2)),
        ("solar", "feed_in", 2, -5, at(0), at(5)),
    ]


def test_spike_detection_is_two_sided_but_preview_shows_first_ten_upward(spark, tables):
    rows = hourly_readings(
        up=VALUES_WITH_SPIKE,
        down=[-kwh for kwh in VALUES_WITH_SPIKE],
        many=[0.0] * 200 + [9.0] * 10 + [10.0],
        flat=[1] * 20,
    )
    data_dir = tables(
        readings=rows,
        node_registry=[{"node": name, "firmware": "v2"} for name in ("up", "flat")],
    )
    assert collect_sorted_rows(
        quality.spike_readings(spark, data_dir).filter("node <> 'many'").drop("ts")
    ) == [
        approx((16, "up", 17, 2, 4, 3.75)),
        approx((32, "down", -17, -2, 4, -3.75)),
    ]
    assert collect_sorted_rows(
        quality.upward_spike_preview(spark, data_dir).drop("z_score")
    ) == [
        *(
            ("many", position, at(199 + position), 9, 11, 10)
            for position in range(1, 11)
        ),
        ("up", 1, at(15), 17, 1, 17),
    ]
    assert collect_sorted_rows(quality.spike_source_trace(spark, data_dir)) == [
        approx(("unknown", 2, 2, 227, 12, 12_000 / 227, (12 / 227) / (13 / 263))),
        approx(("v2", 2, 1, 36, 1, 1000 / 36, (1 / 36) / (13 / 263))),
    ]


def test_no_job_flags_z_score_of_exactly_three_as_spike(spark, tables):
    values_by_node = {
        f"n{tenths}": [tenths / 10] * 17 + [(tenths - 1) / 10, (tenths + 1) / 10]
        for tenths in range(90, 130)
    }
    files = {
        f"{node}.txt": make_meter_file(node, values)
        for node, values in values_by_node.items()
    }
    data_dir = tables(
        readings=hourly_readings(**values_by_node), **make_archive_tables(files)
    )
    spike_counts = run_concurrently(
        spark,
        quality.spike_readings(spark, data_dir).count,
        lambda: quality.upward_spike_preview(spark, data_dir).count(),
        lambda: quality.node_quality_checks(spark, data_dir)
        .filter("spikes > 0")
        .count(),
        lambda: cleaning.iterative_spike_clipping(spark, data_dir)
        .filter("dropped > 0")
        .count(),
        lambda: cleaning.spike_interpolation(spark, data_dir)
        .filter("replaced")
        .count(),
        lambda: scan.anomaly_scan(spark, data_dir).filter("spikes > 0").count(),
        lambda: scan.node_drilldown(spark, data_dir, "n101").filter("is_spike").count(),
    )
    assert spike_counts == [0] * 7


def test_plausible_range_bounds_are_inclusive(spark, tables):
    rows = hourly_readings(
        small=[5, -5, 5.001, -5.001], unusable=[1000, 1001], stray=[-1001, math.inf]
    )
    data_dir = tables(
        readings=rows * 2,
        node_registry=[
            {"node": "small", "max_kwh": 5},
            {"node": "unusable", "max_kwh": 0},
        ],
    )
    assert collect_sorted_rows(
        quality.plausible_range_check(spark, data_dir).drop("node", "ts", "kwh")
    ) == [
        (3, 5, "registry", "high"),
        (4, 5, "registry", "low"),
        (6, 1000, "default", "high"),
        (7, 1000, "default", "low"),
    ]


def test_six_hour_lag_is_neither_late_nor_stale(spark, tables):
    rows = [
        (1, "a", at(0), 1.0, at(6)),
        (2, "a", at(1), -1.0, at(7.5)),
        (3, "a", at(4), None, at(3)),
    ]
    rows += [
        rows[0],
        (4, "a", at(4), 8.0, at(4)),
        (5, "b", at(3.5), None, at(3.5)),
        (6, None, at(9), 1.0, at(10)),
    ]
    data_dir = tables(
        readings=rows, node_registry=[{"node": "a", "max_kwh": 1}, {"node": "c"}]
    )
    assert collect_sorted_rows(quality.node_timeliness(spark, data_dir)) == [
        ("a", 4, 1, 1, 6.5, at(4), 6, "current"),
        ("b", 1, 0, 0, 0, at(3.5), 6.5, "stale"),
        ("c", 0, 0, 0, None, None, None, "never_reported"),
    ]
    assert collect_sorted_rows(quality.quality_scorecard(spark, data_dir)) == [
        ("a", 3 / 5, 2 / 4, 3 / 4, 2 / 3, 3 / 4, 4 / 5),
        ("b", 1, 0, 1, None, 1, 1),
    ]


def test_daily_series_reports_min_max_and_earliest_tied_peak(spark, tables):
    points = [
        ("n", 1, 9.0),
        ("n", 1, -1.0),
        ("n", 23, 4.0),
        ("n", 2, 4.0),
        ("n", 3, None),
        ("n", 48, math.nan),
    ]
    assert collect_sorted_rows(
        cleaning.node_daily_series(spark, tables(readings=feed_rows(points) * 2))
    ) == [
        ("n", date(2024, 1, 1), 4, 7, -1, 4, at(2)),
        ("n", date(2024, 1, 3), 1, 0, None, None, None),
    ]


def test_totals_include_node_with_exactly_95_percent_completeness(spark, tables):
    points = [("kept", hour, 1.0) for hour in range(20) if hour != 5]
    points += [("gappy", hour, 10.0) for hour in range(19) if hour != 6]
    totals = collect_sorted_rows(
        cleaning.totals_excluding_gappy_nodes(spark, tables(readings=feed_rows(points)))
    )
    assert totals[4:7] == [
        (at(4), 1, 1, 10, 1),
        (at(5), 0, 0, 10, 1),
        (at(6), 1, 1, 0, 0),
    ]


def test_utc_conversion_flags_only_dst_transition_hours(spark, tables):
    autumn = datetime(2023, 10, 29)
    spring = datetime(2024, 3, 31)
    times = [at(hour, day) for day in (autumn, spring) for hour in (1.99, 2, 2.5, 3)]
    utc_df = grid.readings_to_utc(
        spark, tables(readings=[(i, "n", ts, 1.0, ts) for i, ts in enumerate(times)])
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(utc_df, "reading_id", "ts_utc", "clock_case")
    ] == [
        *zip(
            (at(hour, autumn) for hour in (-0.01, 0, 0.5, 2)),
            ["normal", "ambiguous", "ambiguous", "normal"],
        ),
        *zip(
            (at(hour, spring) for hour in (0.99, 1, 1.5, 1)),
            ["normal", "nonexistent", "nonexistent", "normal"],
        ),
    ]


def test_latest_version_is_selected_by_arrival_then_id_even_if_null(spark, tables):
    rows = [
        (9, "n", at(1), 5.0, at(1)),
        (3, "n", at(1), math.nan, at(30)),
        (2, "n", at(1), -1.0, at(30)),
    ]
    data_dir = tables(
        readings=[*rows, (1, "n", at(0), 2.0, at(99)), (7, "lone", at(0), 3.0, at(0))]
    )
    merged_df = scheduled.reading_corrections_merge(spark, data_dir)
    assert collect_sorted_rows(merged_df)[-1] == ("n", at(1), 3, None, at(30), at(1))
    assert collect_sorted_rows(live.stream_node_status(spark, data_dir)) == [
        ("lone", 1, 0, 3, None, at(0), 3, at(0)),
        ("n", 4, 1, 2, 3, at(1), None, at(99)),
    ]


def test_stream_deduplicates_across_batches_and_keeps_corrections(
    spark, tables, out_dir
):
    data_dir = tables(readings=feed_rows([("n", 0, 0.0), ("n", 1, None)]))
    live.stream_deduplicate(spark, data_dir, out_dir)
    resent_rows = [(5, "n", at(0), -0.0, at(2)), (6, "n", at(1), math.nan, at(2))]
    append_to_table(
        data_dir,
        "readings",
        [*resent_rows, (7, "n", at(0), 3.0, at(48)), (8, "n", at(0), 4.0, at(48.01))],
    )
    assert collect_sorted_rows(
        live.stream_deduplicate(spark, data_dir, out_dir), "reading_id"
    ) == [(1,), (2,), (7,)]


def test_spike_baseline_requires_24_values_and_includes_late_arriving_history(
    spark, tables, out_dir
):
    # The mean is 10 and the standard deviation is 2.
    history = [10.0] * 16 + [4.0, 16.0, 7.0, 13.0, 9.0, 11.0, 10.0, 10.0]
    rows = hourly_readings(n=history, short=history[1:], flat=[1.0] * 24)
    april = datetime(2024, 4, 1)
    live_readings = [
        ("n", 16.0),
        ("n", 16.5),
        ("n", 3.0),
        ("n", None),
        ("short", 500.0),
        ("flat", 500.0),
    ]
    data_dir = tables(
        readings=rows[12:]
        + [
            (100 + i, node, at(0), kwh, april)
            for i, (node, kwh) in enumerate(live_readings)
        ]
        * 2
    )
    assert collect_sorted_rows(live.stream_spike_alerts(spark, data_dir, out_dir)) == []
    append_to_table(data_dir, "readings", rows[:12])
    alerts_df = live.stream_spike_alerts(spark, data_dir, out_dir).drop("ts")
    assert collect_sorted_rows(alerts_df) == [
        approx((101, "n", 16.5, 10, 2, 3.25)),
        approx((102, "n", 3, 10, 2, -3.5)),
    ]
    assert (
        collect_sorted_rows(
            live.stream_spike_alerts(spark, data_dir, out_dir, live_from=at(1, april))
        )
        == []
    )


def test_outage_confirmation_uses_readings_within_two_hours_after_signal(
    spark, tables, out_dir
):
    signals = [
        (i, bus, at(23), None, False, at(23))
        for i, bus in enumerate(["quiet", "dark", "lit"])
    ]
    data_dir = tables(
        grid_states=[*signals, signals[0], (8, "lit", at(23), 1.0, True, at(23))]
    )
    assert (
        collect_sorted_rows(
            live.stream_outage_confirmation(spark, data_dir, out_dir), "verdict"
        )
        == [("silent",)] * 3
    )
    points = [
        ("quiet", 23, 1.0),
        ("quiet", 25.01, 1.0),
        ("dark", 24, 0.0),
        ("dark", 25, math.nan),
        ("lit", 25, -0.1),
    ]
    append_to_table(data_dir, "readings", feed_rows(points) * 2)
    assert collect_sorted_rows(
        live.stream_outage_confirmation(spark, data_dir, out_dir).drop("event_time")
    ) == [
        (0, "quiet", 0, 0, "silent"),
        (1, "dark", 2, 0, "confirmed"),
        (2, "lit", 1, 1, "contradicted"),
    ]
