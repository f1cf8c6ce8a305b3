"""Tests for the grid model jobs on a hand-built topology: source - trunk - (a, b, c), plus an unsupplied ring."""

from datetime import datetime, timedelta

import pytest

from meterloom.jobs import network
from tests.tables import at, feed_rows, hourly_readings, collect_sorted_rows, summary


def make_branch(
    f_bus: str, t_bus: str, rate_a: float | None = None, **overrides: float
) -> dict:
    return {
        "f_bus": f_bus,
        "t_bus": t_bus,
        "rate_a": rate_a,
        "br_status": 1,
        **overrides,
    }


BUSES = [
    {"bus_i": name, "bus_type": 3 if name == "source" else 1, "bus_area": 1}
    for name in ("source", "trunk", "a", "b", "c", "x", "y", "z")
]
BRANCHES = [
    *[make_branch("source", "trunk", 0.5, tap=1)] * 2,
    make_branch("trunk", "source", 0.5, tap=1),
    make_branch("a", "trunk", 0.05),
    make_branch("trunk", "b", 0.05),
    make_branch("trunk", "c", 0.0),
    make_branch("c", "x", 1.0, br_status=0),
    *(make_branch(*endpoints) for endpoints in ("xy", "yz", "zx")),
]


@pytest.mark.parametrize(
    ("node", "findings"), [("a", []), ("A", [("node_without_bus", "A", 2)])]
)
def test_integrity_check_succeeds_only_without_findings(
    spark, tables, out_dir, node, findings
):
    data_dir = tables(
        buses=BUSES, branches=BRANCHES, readings=hourly_readings(**{node: [1, 2]})
    )
    assert (
        collect_sorted_rows(network.topology_integrity(spark, data_dir, out_dir))
        == findings
    )
    assert summary(out_dir, "topology_integrity")["success"] == (not findings)


def test_open_tie_leaves_ring_unsupplied(spark, tables):
    islands = network.grid_islands(spark, tables(buses=BUSES, branches=BRANCHES))
    assert collect_sorted_rows(islands.drop("bus").distinct()) == [
        ("a", 5, 1, 0, "radial"),
        ("x", 3, 0, 1, "unsupplied"),
    ]


def test_outage_is_located_at_common_upstream_bus_of_affected_nodes(spark, tables):
    readings = hourly_readings(
        at(22), a=[1, 0, 0, 1], b=[1, None, 0, 1], c=[0, 0, 0, 1]
    )
    faults = network.outage_fault_location(
        spark, tables(buses=BUSES, branches=BRANCHES, readings=readings)
    )
    assert collect_sorted_rows(faults) == [(1, at(23), at(24), 3, "trunk", 1, 4)]


def test_branch_loading_sums_downstream_load_and_parallel_ratings(spark, tables):
    readings = hourly_readings(a=[40, 10, 30], b=[10, 45, 25])
    loading = network.branch_peak_loading(
        spark, tables(buses=BUSES, branches=BRANCHES, readings=readings)
    )
    assert collect_sorted_rows(loading) == [
        ("a", "trunk", at(0), 40, 0.05, 80),
        ("b", "trunk", at(1), 45, 0.05, 90),
        ("c", "trunk", None, None, None, None),
        ("trunk", "source", at(1), 55, 1, 5.5),
    ]


def test_upgrade_plan_prioritizes_heating_load_over_higher_constant_load(spark, tables):
    noon_timestamps = [
        datetime(2024, 1, 1, 12) + timedelta(days=day) for day in range(60)
    ]
    temperatures = [(0, 10, 10, 0)[day % 4] for day in range(60)]
    heating_loads = [
        ("a", 24 * day, 10 + 1.5 * (17 - temperatures[day])) for day in range(60)
    ]
    constant_loads = [
        (node, 24 * day, kwh)
        for node, kwh in (("b", 42.0), ("c", 5.0))
        for day in range(60)
    ]
    data_dir = tables(
        buses=BUSES,
        branches=BRANCHES,
        readings=feed_rows(heating_loads + constant_loads, noon_timestamps[0]),
        weather_history=[
            (1, ts, temperature)
            for ts, temperature in zip(noon_timestamps, temperatures)
        ],
    )
    plan = network.cable_upgrade_plan(spark, data_dir, design_temp_c=-20)
    assert collect_sorted_rows(
        plan, "priority", "bus", "asset", "action", "design_peak_kwh"
    ) == [
        (1, "a", "cable", "plan_upgrade", pytest.approx(10 + 1.5 * 37, rel=0.03)),
        (2, "b", "cable", "watch", pytest.approx(42)),
        (3, "trunk", "transformer", "none", pytest.approx(57 + 1.5 * 37, rel=0.03)),
        (4, "c", "cable", "unrated", pytest.approx(5)),
    ]
