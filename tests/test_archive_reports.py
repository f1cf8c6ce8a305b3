"""Tests for archive profiles and views against hand-computed results. Malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from meterloom.jobs import archive, integration, scan
from tests.tables import (
    make_archive_tables,
    at,
    make_forecast_body,
    make_meter_file,
    collect_sorted_rows,
)

FILES = {
    "a.txt": [
        "header",
        "a;02.03.2021 06:00;2,345",
        "A;31.01.2021 06:00;-1,015",
        " ;31.01.2021 06:00;",
        "a;05.06.2021 06:00;99;too wide",
        "A ;31.01.2021 07:00;3",
    ],
    "ø.txt": ["header", "Ø;01.02.2021 06:00;none", "ø;02.03.2021 06:00;0,655"],
    "blank.txt": ["header", "blank;01.02.2021 06:00"],
    "unreadable.txt": ["header", "other;never;1"],
}


@pytest.fixture
def files(tables):
    return tables(**make_archive_tables(FILES))


def test_profile_rounds_half_to_even_and_skips_only_the_line_with_extra_fields(
    spark, files
):
    assert collect_sorted_rows(archive.node_file_profile(spark, files)) == [
        ("a", 4, -1.02, 3, 1.44, date(2021, 1, 31), date(2021, 3, 2)),
        ("blank", 1, None, None, None, date(2021, 2, 1), date(2021, 2, 1)),
        ("ø", 2, 0.66, 0.66, 0.66, date(2021, 2, 1), date(2021, 3, 2)),
    ]


def test_case_only_mismatch_is_limited_to_ascii_letters(spark, files):
    assert collect_sorted_rows(archive.file_node_mismatch(spark, files)) == [
        ("a", "", "empty", 1, 4),
        ("a", "A", "case_only", 2, 3),
        ("ø", "Ø", "other_node", 1, 2),
    ]


def test_monthly_counts_use_distinct_timestamps_and_peak_ties_resolve_to_earliest(
    spark, files
):
    months = collect_sorted_rows(integration.monthly_consumption(spark, files))
    assert months == [
        ("2021-01", pytest.approx(1.985), 2),
        ("2021-02", 0, 1),
        ("2021-03", pytest.approx(3), 1),
    ]
    assert collect_sorted_rows(integration.grid_peak_summary(spark, files)) == [
        (
            4,
            5,
            date(2021, 1, 31),
            date(2021, 3, 2),
            datetime(2021, 1, 31, 7),
            3,
            pytest.approx(4.985 / 4),
        )
    ]


def test_daily_coverage_requires_same_time_of_day_as_first_reading(spark, files):
    assert collect_sorted_rows(integration.calendar_completeness(spark, files)) == [
        (31, 28, 4, 12.9, 9.7)
    ]


def test_only_national_columns_are_null_without_balance_data(spark, files):
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(integration.output_null_profile(spark, files))
    }
    national_columns = [
        f"{metric}_gwh"
        for metric in ("export", "import", "net_consumption", "hydro", "wind")
    ]
    assert profile == {
        **{("annual", name): (1, 1, 100) for name in national_columns},
        **{
            ("annual", name): (1, 0, 0)
            for name in ("year", "total_kwh", "hourly_readings", "total_gwh")
        },
        **{("hourly", name): (4, 0, 0) for name in ("ts", "total_kwh", "year_month")},
    }


def test_date_range_is_inclusive_and_does_not_fill_gaps(spark, tables, out_dir):
    times = [
        "09.02.2021 23:59:59",
        "10.02.2021",
        "10.02.2021 00:00",
        "20.11.2022 23:59:59",
        "21.11.2022",
    ]
    data_dir = tables(
        **make_archive_tables({"n.txt": ["header", *(f"n;{time};1" for time in times)]})
    )
    in_range_df = integration.hourly_series_in_range(spark, data_dir, out_dir)
    assert collect_sorted_rows(in_range_df) == [
        (datetime(2021, 2, 10), 2),
        (datetime(2022, 11, 20, 23, 59, 59), 1),
    ]
    assert (
        integration.hourly_series_in_range(
            spark, "no such folder", out_dir, None, None
        ).count()
        == 4
    )


def test_findings_are_numbered_deterministically_and_include_all_nodes(spark, tables):
    anomalous_lines = [
        *make_meter_file("bad", [0] * 7 + [1] * 12 + [50.0]),
        "bad;01.01.2024 22:00;1",
    ]
    data_dir = tables(
        **make_archive_tables(
            {
                "bad.txt": anomalous_lines,
                "good.txt": make_meter_file("good", [1, 2]),
                "none.txt": [],
            }
        )
    )
    assert collect_sorted_rows(scan.report_findings(spark, data_dir)) == [
        ("bad", 1, "ANOMALY", "missing_timestamps", 2, None),
        ("bad", 2, "ANOMALY", "spikes", 1, 50),
        ("bad", 3, "ANOMALY", "extended_zero_consumption", 1, None),
        ("good", 0, "OK", None, None, None),
        ("none", 0, "ERROR", None, None, None),
    ]


def test_drilldown_orders_by_time_then_line_and_includes_files_with_errors(
    spark, tables
):
    lines = [
        *make_meter_file("n", [1] * 15),
        "n;01.01.2024;17",
        "n;31.12.2023;",
        "n;02.01.2024;1;too wide",
    ]
    rows = collect_sorted_rows(
        scan.node_drilldown(
            spark, tables(**make_archive_tables({"n.txt": lines, "N.txt": lines})), "n"
        )
    )
    assert rows == [
        (2, 2, at(0), 1, False, "ERROR"),
        *((hour + 2, hour + 3, at(hour), 1, False, "ERROR") for hour in range(1, 15)),
        (17, 3, at(0), 17, True, "ERROR"),
        (18, 1, at(-24), None, False, "ERROR"),
    ]


def test_forecast_ingest_rejects_json_with_trailing_content(spark, tables):
    body = make_forecast_body({"2024-01-01T00:00:00Z": {"air_temperature": 1}})
    suffixes = [
        " \n",
        ',"x":1',
        ',"complete":true}garbage',
        "]",
        ',{"seal":0}]',
        f",{body}",
        "}",
        ",",
    ]
    data_dir = tables(
        weather_payloads=[
            (payload_id, 7, at(0), body + suffix)
            for payload_id, suffix in enumerate(suffixes)
        ]
    )
    assert collect_sorted_rows(
        integration.weather_forecast_ingest(spark, data_dir), "payload_id"
    ) == [(0,)]
