"""Tests for live feed quality checks, cleaning and exports, using small hand-computed cases."""

import math
from datetime import date
from pathlib import Path

import pytest

from meterloom.jobs import cleaning, grid, quality
from meterloom.sources.feed import current_readings
from meterloom.sources.store import Store
from meterloom.sources.tables import read_table
from tests.tables import (
    at,
    feed_rows,
    hourly_readings,
    collect_sorted_rows,
    read_stored_rows,
    summary,
    write_tables,
)

READING_VERSIONS = [
    (9, "corrected", at(0), 1.0, at(1)),
    (2, "corrected", at(0), math.nan, at(2)),
    (3, "tied", at(0), 0.0, at(1)),
    (4, "tied", at(0), -0.0, at(1)),
    *[(5, "copied", at(0), 5.0, at(1))] * 3,
    (6, None, at(0), 1.0, at(1)),
    (7, "timeless", None, 1.0, at(1)),
]


def test_current_readings_keeps_latest_version_even_if_null(spark, tables):
    current_df = current_readings(
        read_table(spark, tables(readings=READING_VERSIONS), "readings")
    )
    assert collect_sorted_rows(current_df, "node", "reading_id", "kwh") == [
        ("copied", 5, 5),
        ("corrected", 2, None),
        ("tied", 4, 0),
    ]


def test_distinguishes_duplicates_from_conflicts(spark, tables):
    duplicates_df = quality.duplicate_readings(spark, tables(readings=READING_VERSIONS))
    assert collect_sorted_rows(duplicates_df, "node", "row_count", "kind") == [
        ("copied", 3, "redelivered"),
        ("corrected", 2, "conflict"),
        ("tied", 2, "resent"),
    ]


def test_quality_checks_detect_gaps_negatives_spikes_and_zero_runs(spark, tables):
    points = [("half_past", hour, 1.0) for hour in (0.5, 1, 1.5, 1.5, 26, 49.5, 51)]
    points += [("daily_zeros", 24 * day, 0.0) for day in range(7)]
    points += [("constant", hour, 0.1) for hour in range(50)] + [("lone", 0, math.inf)]
    points += [("dip", hour, -90.0 if hour == 30 else 1.0) for hour in range(40)]
    assert collect_sorted_rows(
        quality.node_quality_checks(spark, tables(readings=feed_rows(points)))
    ) == [
        ("constant", 50, 0, 0, 0, None, 0, "OK"),
        ("daily_zeros", 7, 138, 0, 0, None, 1, "ANOMALY"),
        ("dip", 40, 0, 1, 1, -90, 0, "ANOMALY"),
        ("half_past", 7, 48, 0, 0, None, 0, "ANOMALY"),
        ("lone", 1, 0, 0, 0, None, 0, "OK"),
    ]


def test_gaps_are_assigned_first_matching_reason(spark, tables, out_dir):
    readings = feed_rows(("n", hour, None) for hour in (0, 40, 65, 91, 93.5))
    quality.gap_intervals(
        spark,
        tables(readings=readings, node_registry=[("n", date(2024, 1, 2))]),
        out_dir,
    )
    assert read_stored_rows(
        out_dir, "gap_intervals", "first_missing", "hours", "reason"
    ) == [
        (at(1), 39, "deployment_gap"),
        (at(41), 24, "transmission_error"),
        (at(66), 25, "meter_fault"),
        (at(92), 2, "transmission_error"),
    ]


def test_unexplained_zero_run_for_active_customer_creates_one_inspection_order(
    spark, tables, out_dir
):
    data_dir = tables(
        readings=hourly_readings(touched=[0] * 7, dismissed=[0] * 7, vacant=[0] * 7),
        node_registry=[
            ("touched", None, True),
            ("dismissed", None, True),
            ("vacant", None, False),
        ],
        fault_tickets=[
            *[(2, "touched", at(6), None, None)] * 2,
            (1, "touched", at(-50), at(0), "outage"),
            (3, "dismissed", at(0), at(6), "no_fault"),
            (4, "dismissed", at(3), at(2), "outage"),
            (5, "dismissed", at(6.01), None, "outage"),
        ],
    )
    quality.zero_run_inspections(spark, data_dir, out_dir)
    zero_runs_df = quality.zero_run_inspections(spark, data_dir, out_dir)
    assert collect_sorted_rows(zero_runs_df, "node", "ticket_ids", "action") == [
        ("dismissed", [], "inspect"),
        ("touched", [1, 2], "explained"),
        ("vacant", [], "none"),
    ]
    assert read_stored_rows(out_dir, "inspection_orders", "node") == [("dismissed",)]


def test_grid_state_is_valid_for_exactly_24_hours(spark, tables):
    data_dir = tables(
        readings=feed_rows(("n", hour, 1.0) for hour in (4, 5, 29, 29.01)),
        grid_states=[
            (1, "n", at(5), 1.0, True, at(9)),
            (2, "n", at(5), math.nan, None, at(5)),
        ],
    )
    states = collect_sorted_rows(
        grid.readings_with_grid_state(spark, data_dir), "ts", "event_id", "voltage_pu"
    )
    assert states == [
        (at(4), None, None),
        (at(5), 2, None),
        (at(29), 2, None),
        (at(29.01), None, None),
    ]


def test_billing_holds_suspect_readings_for_review(spark, tables, out_dir):
    readings = hourly_readings(at(-2), n=[1, 2, None, -1, 500, *[1] * 20])
    totals_df = cleaning.billing_month_totals(spark, tables(readings=readings), out_dir)
    assert collect_sorted_rows(totals_df) == [
        ("n", "2023-12", 3, 0, 0, 0, True),
        ("n", "2024-01", 20, 499, 3, 0, False),
    ]
    review_rows = read_stored_rows(out_dir, "billing_review", "kwh", "hold_reason")
    assert review_rows == [(None, "no_value"), (-1, "negative"), (500, "spike")]


def test_export_flags_all_rows_by_month_and_is_idempotent(spark, tables, out_dir):
    kwh_by_hour = {-1: 1.0, 2: None, 3: -1.0, 4: 500.0} | {
        hour: 0.0 if hour < 12 else 1.0 for hour in range(5, 20)
    }
    data_dir = tables(
        readings=feed_rows(("n", *point) for point in kwh_by_hour.items())
    )
    cleaning.regulatory_export(spark, data_dir, out_dir)
    assert cleaning.regulatory_export(spark, data_dir, out_dir).count() == 21
    partitions = sorted(
        folder.name
        for folder in Path(out_dir, "regulatory_export").glob("year_month=*")
    )
    assert partitions == ["year_month=2023-12", "year_month=2024-01"]
    january_counts = {
        "missing": 2,
        "negative": 1,
        "no_value": 1,
        "spike": 1,
        "valid": 8,
        "zero_run": 7,
    }
    counts = read_stored_rows(
        out_dir, "regulatory_export_counts", "year_month", "flag", "rows"
    )
    assert counts == [
        ("2023-12", "valid", 1),
        *(("2024-01", *count) for count in january_counts.items()),
    ]
    assert summary(out_dir, "regulatory_export") == {"success": True, "rows": 21}


def test_single_month_export_preserves_other_partitions(spark, tmp_path, out_dir):
    original_dir = write_tables(
        tmp_path / "old", readings=hourly_readings(at(-1), n=[1, 2])
    )
    cleaning.regulatory_export(spark, original_dir, out_dir)
    corrected_dir = write_tables(
        tmp_path / "new", readings=hourly_readings(at(-1), n=[10, 20])
    )
    assert collect_sorted_rows(
        cleaning.regulatory_export(spark, corrected_dir, out_dir, month="2024-01"),
        "kwh",
    ) == [(20,)]
    assert read_stored_rows(out_dir, "regulatory_export", "year_month", "kwh") == [
        ("2023-12", 1),
        ("2024-01", 20),
    ]
    assert read_stored_rows(
        out_dir, "regulatory_export_counts", "year_month", "rows"
    ) == [("2023-12", 1), ("2024-01", 1)]


def test_export_fails_on_row_count_mismatch(spark, tables, out_dir, monkeypatch):
    original_write = Store.write_partitions

    def lossy_write(store, name, df, *partition_by):
        original_write(
            store,
            name,
            df.limit(1) if name == "regulatory_export" else df,
            *partition_by
        )

    monkeypatch.setattr(Store, "write_partitions", lossy_write)
    with pytest.raises(RuntimeError, match="does not match its row counts"):
        cleaning.regulatory_export(
            spark, tables(readings=hourly_readings(n=[1, 2])), out_dir
        )
    assert not summary(out_dir, "regulatory_export")["success"]


def test_submission_is_semicolon_delimited_with_control_totals(spark, tables, out_dir):
    points = [
        ("home", 1, 1.5),
        ("home", 2, -9.0),
        ("home", 4, 4.5),
        ("solar", 1, -2.0),
        ("solar", 3, None),
    ]
    data_dir = tables(
        readings=feed_rows([*points, ("stray", 1, 1.0)]),
        node_registry=[{"node": "home"}, {"node": "solar", "prosumer": True}],
        buses=[{"bus_i": name, "bus_area": 7} for name in ("home", "solar", "stray")],
    )
    cleaning.regulator_submission(spark, data_dir, out_dir)

    def read_submission_lines(name: str) -> list[str]:
        files = Path(out_dir, "submission", name).glob("*.csv")
        return sorted(
            line for file in files for line in file.read_text().splitlines()[1:]
        )

    assert read_submission_lines("records/year_month=2024-01") == [
        "7;home;2024-01-01T00:00Z;PT1H;1,500;0,000;M;",
        "7;home;2024-01-01T01:00Z;PT1H;2,500;0,000;E;negative",
        "7;home;2024-01-01T02:00Z;PT1H;3,500;0,000;E;transmission_error",
        "7;home;2024-01-01T03:00Z;PT1H;4,500;0,000;M;",
        "7;solar;2024-01-01T00:00Z;PT1H;0,000;2,000;M;",
        "7;solar;2024-01-01T01:00Z;PT1H;;;X;meter_fault",
        "7;solar;2024-01-01T02:00Z;PT1H;;;X;no_value",
    ]
    assert read_submission_lines("control_totals") == ["2024-01;7;2;3;2;2;12,000;2,000"]
    assert read_submission_lines("withheld_nodes") == ["stray;1;unregistered"]
