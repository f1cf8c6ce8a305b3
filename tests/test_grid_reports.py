"""Tests for reports that join the feed with area, control system and weather data, using hand-computed cases."""

import math
from datetime import date, datetime

from pytest import approx

from meterloom.jobs import grid, network
from tests.tables import at, feed_rows, collect_sorted_rows

# Nodes "a" and "b" belong to area 7; "stray" has no area.
BUSES = [
    {"bus_i": "a", "bus_area": 7, "vmin": 0.9, "vmax": 1.1},
    {"bus_i": "b", "bus_area": 7},
    {"bus_i": "stray"},
]
FEBRUARY, APRIL = 31 * 24, 91 * 24


def test_voltage_at_limit_or_without_limit_is_not_a_violation(spark, tables):
    events = [
        ("a", 0, 0.9, True),
        ("a", 1, 0.89, True),
        ("a", 2, 0.0, False),
        ("a", 3, math.inf, True),
    ]
    events += [("a", 24, 1.1, True), ("a", 48, 1.11, True), ("b", 0, 5.0, True)]
    states = [
        (i, bus, at(hour), voltage, energized, at(hour))
        for i, (bus, hour, voltage, energized) in enumerate(events)
    ]
    readings = feed_rows(
        [("a", 0, 9.0), ("a", 0, 1.0), ("a", 23, 2.0), ("a", 24, 4.0), ("b", 0, 8.0)]
    )
    data_dir = tables(buses=BUSES, grid_states=states * 2, readings=readings)
    assert collect_sorted_rows(grid.voltage_band_violations(spark, data_dir)) == [
        ("a", date(2024, 1, 1), 2, 1, 0, 0.89, 0.9, 3),
        ("a", date(2024, 1, 3), 1, 0, 1, 1.11, 1.11, None),
    ]


def test_spike_trace_uses_first_matching_delivery_kind_and_grid_state(spark, tables):
    rows = feed_rows(("a", hour, 1.0) for hour in range(13))
    rows += [
        rows[0],
        (20, "a", at(1), 1.0, at(9)),
        (21, "a", at(2), 17.0, at(9)),
        (22, "a", at(20), None, at(20)),
    ]
    rows += [
        (23, "a", at(13), 1.0, at(12)),
        (24, "a", at(14), 1.0, at(20)),
        (25, "a", at(15), 1.0, at(21.01)),
    ]
    states = [
        (1, "a", at(1), 0.0, False, at(1)),
        (2, "a", at(2), 1.2, True, at(2)),
        (3, "a", at(3), 1.1, True, at(3)),
    ]
    assert collect_sorted_rows(
        grid.spike_delivery_trace(
            spark, tables(readings=rows, grid_states=states, buses=BUSES)
        )
    ) == [
        ("conflict", "out_of_band", 1, 1, 1, 1000, 16),
        ("early", "energized", 1, 1, 0, 0, 0),
        ("late", "energized", 1, 1, 0, 0, 0),
        ("on_time", "energized", 1, 11, 0, 0, 0),
        ("redelivered", "unknown", 1, 1, 0, 0, 0),
        ("resent", "de_energized", 1, 1, 0, 0, 0),
    ]


def test_area_exports_only_when_net_load_is_negative(spark, tables):
    points = [
        ("a", 0, -3.0),
        ("b", 0, 2.0),
        ("a", 1, -2.0004),
        ("b", 1, 2.0),
        ("a", 2, 1.5),
        ("b", FEBRUARY, -1.0),
    ]
    data_dir = tables(
        readings=feed_rows(points),
        buses=BUSES,
        node_registry=[{"node": "a", "prosumer": True}],
    )
    assert collect_sorted_rows(grid.prosumer_feed_in(spark, data_dir)) == [
        approx((7, "2024-01", 1, 1.5, 5.0004, 1))
    ]


def test_trend_excludes_spikes_and_negatives_and_compares_only_adjacent_months(
    spark, tables
):
    points = [
        *(("a", hour, 1.0) for hour in range(15)),
        ("a", 15, 17.0),
        ("stray", 0, 1.0),
    ]
    points += [("b", 0, 5.0), ("b", 1, -2.0), ("b", FEBRUARY, 30.0), ("b", APRIL, 6.0)]
    assert collect_sorted_rows(
        grid.area_monthly_trend(spark, tables(readings=feed_rows(points), buses=BUSES))
    ) == [
        (7, "2024-01", 20, 2, 10, None),
        (7, "2024-02", 30, 1, 30, 50),
        (7, "2024-04", 6, 1, 6, None),
    ]


def test_rollup_computes_share_of_parent_level(spark, tables):
    points = [
        ("a", 0, 1.0),
        ("a", 1, 2.0),
        ("b", 0, 1.0),
        ("b", 1, None),
        ("stray", 0, 2.0),
        ("unknown", 0, -2.0),
    ]
    assert collect_sorted_rows(
        grid.area_node_rollup(spark, tables(readings=feed_rows(points), buses=BUSES))
    ) == [
        ("area", None, None, 0, 2, 0),
        ("area", 7, None, 4, 3, 100),
        ("grid", None, None, 4, 5, None),
        ("node", None, "stray", 2, 1, None),
        ("node", None, "unknown", -2, 1, None),
        ("node", 7, "a", 3, 2, 75),
        ("node", 7, "b", 1, 1, 25),
    ]


def test_peaks_tied_at_three_decimals_resolve_to_earliest(spark, tables):
    points = [
        ("a", 0, 1.0),
        ("a", 0.5, 2.0),
        ("b", 0, 1.0),
        ("b", 1, 4.0004),
        ("a", 5, 1.0),
        ("a", FEBRUARY, -1.0),
    ]
    assert collect_sorted_rows(
        grid.area_peak_coincidence(
            spark, tables(readings=feed_rows(points), buses=BUSES)
        )
    ) == [
        (
            7,
            "2024-01",
            at(0),
            4,
            approx(9.0004 / 3),
            approx(7.0004),
            approx(4 / 7.0004),
        ),
        (7, "2024-02", at(FEBRUARY), -1, -1, -1, None),
    ]


def test_load_profile_separates_weekdays_from_weekends_and_interpolates_median(
    spark, tables
):
    # 2024-01-01 is a Monday.
    kwh_by_day = {0: 1.0, 1: 2.0, 3: 5.0, 4: 12.0, 5: 3.0, 6: 4.0}
    points = [
        *(("a", 24 * day + 8, kwh) for day, kwh in kwh_by_day.items()),
        ("b", 24 * 6 + 8.5, 2.0),
    ]
    assert collect_sorted_rows(
        grid.area_load_profile(spark, tables(readings=feed_rows(points), buses=BUSES))
    ) == [
        (7, "weekday", 8, 4, 5, 3.5, 12),
        (7, "weekend", 8, 2, 4.5, 4.5, 6),
    ]


def test_ambiguous_dst_hour_averages_both_weather_observations(spark, tables):
    day = datetime(2023, 10, 29)
    weather = [
        (7, at(0, day), 4.0, 1.0),
        (7, at(0, day), 4.0, 1.0),
        (7, at(1, day), 8.0, math.nan),
        (7, at(9, day), 0.0),
    ]
    readings = feed_rows(
        [("a", 2, 1.0), ("b", 2.5, 2.0), ("a", 3, None), ("stray", 2, 9.0)], day
    )
    data_dir = tables(readings=readings, buses=BUSES, weather_history=weather)
    assert collect_sorted_rows(grid.weather_consumption_hourly(spark, data_dir)) == [
        (7, at(2, day), 3, 2, 6, 1, None, None),
        (7, at(3, day), 0, 1, None, None, None, None),
    ]


def test_temperature_sensitivity_requires_14_days_and_uses_local_date(spark, tables):
    weather = [(7, at(24 * day - 1), float(day)) for day in range(14)]
    points = [
        (node, 24 * day + 12, kwh)
        for day in range(14)
        for node, kwh in (("a", 40.0 - 2 * day), ("b", 3.0))
    ]
    points += [("c", 24 * day, float(day)) for day in range(13)]
    data_dir = tables(
        readings=feed_rows(points),
        buses=[*BUSES, {"bus_i": "c", "bus_area": 7}],
        weather_history=weather,
    )
    assert collect_sorted_rows(grid.temperature_sensitivity(spark, data_dir)) == [
        approx(("a", 14, -2, 40, -1)),
        approx(("b", 14, 0, 3, None)),
    ]


def test_bus_degree_counts_parallel_branches_but_not_duplicates_or_self_loops(
    spark, tables
):
    edges = [
        ("a", "b", 1, 0.1),
        ("a", "b", 1, 0.1),
        ("b", "a", 1, 0.2),
        ("a", "elsewhere", 1, 0.1),
        ("b", "a", 0, 0.1),
    ]
    edges += [
        ("stray", "stray", 1, 0.1),
        ("stray", None, 1, 0.1),
        ("stray", "a", None, 0.1),
    ]
    branches = [
        dict(zip(("f_bus", "t_bus", "br_status", "br_r"), edge)) for edge in edges
    ]
    degrees_df = network.bus_degree(spark, tables(buses=BUSES, branches=branches))
    assert collect_sorted_rows(degrees_df) == [
        ("a", 3, 1, 2),
        ("b", 2, 1, 1),
        ("stray", 0, 0, 0),
    ]
