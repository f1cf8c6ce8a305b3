"""Check which values the regulator submission reports as measured, using hand-computed cases."""

from datetime import date, datetime

import pytest

from meterloom.jobs import cleaning
from tests.tables import at, collect_sorted_rows, write_tables

SPRING = datetime(2024, 3, 31)
AUTUMN = datetime(2023, 10, 29)

READINGS = {
    "spring": {at(hour, SPRING): 2.0 for hour in (1, 2, 3, 4)},
    "only_skipped": {at(hour, SPRING): 2.0 for hour in (1, 2, 4)},
    "autumn": {at(hour, AUTUMN): kwh for hour, kwh in ((2, 1.0), (3, 3.0))},
    "limited": {
        at(1): 3.0,
        at(1.5): 5.0,
        at(2): 5.001,
        at(3): 2.0,
        at(4): -5.001,
        at(5): -4.0,
    },
    "solar": {at(hour): -500.0 if hour == 8 else 1.0 for hour in range(1, 17)},
    "both_ways": {at(1): 3.0, at(1.5): -3.0},
    "new": {at(-2): 1.0, at(0): 3.0},
    "wrong_century": {
        datetime(1890, 1, 1, 23, 58): 1.0,
        datetime(1890, 1, 2, 0, 10): 2.0,
    },
}
NODE_REGISTRY = {
    "limited": {"max_kwh": 5.0},
    "new": {"commissioned_on": date(2024, 1, 1)},
}


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Return sorted hourly records per node: UTC start, consumption, feed-in, quality and remark."""
    readings = [
        (node, ts, kwh)
        for node, kwh_by_ts in READINGS.items()
        for ts, kwh in kwh_by_ts.items()
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("submission"),
        readings=[
            (reading_id, node, ts, kwh, ts)
            for reading_id, (node, ts, kwh) in enumerate(readings)
        ],
        node_registry=[
            {"node": node, "prosumer": True, **NODE_REGISTRY.get(node, {})}
            for node in READINGS
        ],
        buses=[{"bus_i": node, "bus_area": 1} for node in READINGS],
    )
    rows = collect_sorted_rows(
        cleaning.regulator_submission(spark, data_dir).drop("area", "year_month")
    )
    return {node: [row[1:] for row in rows if row[0] == node] for node in READINGS}


def test_reading_in_spring_dst_gap_is_excluded(delivered):
    remarks = [None, "clock_change", None]
    assert delivered["spring"] == [
        (at(hour, SPRING), 2, 0, "measured", remark)
        for hour, remark in enumerate(remarks)
    ]
    assert delivered["only_skipped"][1] == (
        at(1, SPRING),
        2,
        0,
        "estimated",
        "clock_change",
    )


def test_second_hour_of_autumn_dst_overlap_is_estimated(delivered):
    assert delivered["autumn"] == [
        (at(0, AUTUMN), 1, 0, "measured", None),
        (at(1, AUTUMN), 2, 0, "estimated", "clock_change"),
        (at(2, AUTUMN), 3, 0, "measured", None),
    ]


def test_max_kwh_applies_to_absolute_value_of_each_reading(delivered):
    assert delivered["limited"] == [
        (at(0), 8, 0, "measured", None),
        (at(1), 5, 0, "estimated", "implausible"),
        (at(2), 2, 0, "measured", None),
        (at(3), 0, 1, "estimated", "implausible"),
        (at(4), 0, 4, "measured", None),
    ]


def test_prosumer_negative_spike_is_replaced_with_estimate(delivered):
    assert delivered["solar"][7] == (at(7), 1, 0, "estimated", "spike")


def test_consumption_and_feed_in_within_same_hour_are_not_netted(delivered):
    assert delivered["both_ways"] == [(at(0), 3, 3, "measured", None)]


def test_readings_before_commissioning_are_marked_as_trial(delivered):
    assert [record[3:] for record in delivered["new"]] == [
        ("measured", "trial"),
        ("estimated", "deployment_gap"),
        ("measured", None),
    ]


def test_utc_hour_spanning_two_local_days_is_not_duplicated(delivered):
    assert delivered["wrong_century"] == [
        (datetime(1890, 1, 1, 23), 3, 0, "measured", None)
    ]


def test_submission_leaves_caller_session_unchanged(spark, empty_dir):
    conf_before = spark.conf.getAll
    assert cleaning.regulator_submission(spark, empty_dir).sparkSession is spark
    assert spark.conf.getAll == conf_before
