"""Unit tests for column expressions. The malformed strings are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from meterloom.functions import clock, hour_sets, numbers, text
from meterloom.functions.clock import wall_time_literal


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates constant column expressions to a list of values."""
    return lambda *columns: list(spark.range(1).select(*columns).first())


@pytest.fixture
def check(evaluate):
    """Return a helper that asserts a column function maps each input literal to its expected output."""

    def assert_outputs(column_fn, expected: dict) -> None:
        assert (
            dict(
                zip(expected, evaluate(*(column_fn(lit(value)) for value in expected)))
            )
            == expected
        )

    return assert_outputs


def test_parse_day_first_time_accepts_three_formats(check):
    valid_cases = {
        "01.03.2019": datetime(2019, 3, 1),
        "29.02.2020 23:59": datetime(2020, 2, 29, 23, 59),
        "31.03.2024 01:30:05": datetime(2024, 3, 31, 1, 30, 5),
    }
    invalid_inputs = [
        "29.02.2021",
        "1.3.2019",
        "01.03.2019 24:00",
        "01.03.2019 01:00:60",
        "2019-03-01",
        "01.03.2019\n",
        "",
    ]
    check(text.parse_day_first_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_decimal_comma_allows_spaces_and_rejects_other_formats(check):
    invalid_inputs = ["12.5", "1,", ",5", "+1", "1e3", "NaN", "١٢", "", "9" * 400]
    check(
        text.parse_decimal_comma,
        {"12,5": 12.5, "1 234,25": 1234.25, "-3": -3.0} | dict.fromkeys(invalid_inputs),
    )


def test_parse_scientific_accepts_optional_exponent(check):
    check(
        text.parse_scientific,
        {"2.5E-04": 0.00025, "+3": 3.0, "1d": None, "Infinity": None, "0x10": None},
    )


def test_nan_and_infinity_become_null(check):
    check(
        numbers.finite,
        {math.nan: None, math.inf: None, -math.inf: None, -1e308: -1e308},
    )


def test_round_half_even_tolerates_floating_point_error(check):
    expected = {2.345: 2.34, 2.355: 2.36, 2.3450000000000006: 2.34, 2.3451: 2.35}
    check(lambda value: numbers.round_half_even(value, 2), expected)


def test_percent_is_null_for_zero_denominator(evaluate):
    assert evaluate(
        numbers.percent(lit(1), lit(0)), numbers.percent(lit(1), lit(8))
    ) == [None, 12.5]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Oslo", "Asia/Kathmandu"])
def test_wall_clock_arithmetic_ignores_session_time_zone(evaluate, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    dst_gap_ts = wall_time_literal("2024-03-31 02:30:00")
    assert evaluate(
        clock.hour_start(dst_gap_ts),
        clock.format_minute(dst_gap_ts),
        clock.hours_between(
            wall_time_literal("2024-03-31"), dst_gap_ts + clock.hours(1)
        ),
        clock.local_to_utc(dst_gap_ts),
        clock.local_to_utc(wall_time_literal("2023-10-29 02:30:00")),
        clock.hour_start(wall_time_literal("1969-12-31 23:59:59")),
    ) == [
        datetime(2024, 3, 31, 2),
        "2024-03-31 02:30",
        3.5,
        datetime(2024, 3, 31, 1, 30),
        datetime(2023, 10, 29, 0, 30),
        datetime(1969, 12, 31, 23),
    ]


def test_hours_spanned_handles_partial_first_and_last_days(evaluate):
    start_ts = wall_time_literal("2024-01-01 22:30")
    end_ts = wall_time_literal("2024-01-03 01:10")
    days = [lit(f"2024-01-0{day}").cast("date") for day in (1, 2, 3)]
    hours_per_day = (
        hour_sets.members(hour_sets.hours_spanned(day, start_ts, end_ts))
        for day in days
    )
    assert evaluate(*hours_per_day) == [[22, 23], list(range(24)), [0, 1]]
