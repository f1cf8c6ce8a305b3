"""Tests for combining consumption totals with weather and national statistics. Malformed responses are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from meterloom.jobs import grid, integration, refresh
from tests.tables import (
    make_archive_tables,
    at,
    make_forecast_body,
    append_to_table,
    collect_sorted_rows,
    read_stored_rows,
    summary,
)

ARCHIVE = make_archive_tables(
    {
        "a.txt": [
            "header",
            "a;01.03.2019;495 000",
            "a;31.01.2021 23:00;2 784 360,255",
            "a;01.03.2021;",
        ],
        "b.txt": [
            "header",
            "b;01.03.2019 00:00;81,013",
            "b;01.03.2019 00:00;5;too wide",
        ],
    }
)
BALANCE_HEADER = "Unnamed: 0,Net consumption 2019,Net consumption 2021,Import 2019,Import 2019,Solar power 2019,Export 2019,NB"
NATIONAL_PAYLOADS = [
    (1, at(0), "Net consumption 2019\n1\n"),
    (2, at(1), f"{BALANCE_HEADER}\n0,126051,131300,10,20,3,..,7\n"),
    (3, at(2), " <html>"),
    (4, at(3), None),
]
FORECAST_BODY = make_forecast_body(
    {
        "2024-03-31T00:00:00Z": {"air_temperature": -2, "wind_speed": "3"},
        "2024-03-31T02:00:00Z": {"wind_speed": 4.5},
    }
)
FORECAST_PAYLOADS = [
    (1, 7, at(0), FORECAST_BODY),
    (2, 7, at(1), FORECAST_BODY[:-3]),
    (
        3,
        7,
        at(2),
        make_forecast_body({"2024-03-31T00:00:00Z": {}, "2024-03-31T01:00:00Z": None}),
    ),
    (4, 7, at(3), None),
]


@pytest.fixture
def inputs(tables):
    return tables(
        **ARCHIVE,
        national_payloads=NATIONAL_PAYLOADS,
        weather_payloads=FORECAST_PAYLOADS,
    )


def test_hourly_consumption_is_written_as_table_and_csv(spark, inputs, out_dir):
    hourly_df = integration.hourly_consumption(spark, inputs, out_dir)
    assert collect_sorted_rows(hourly_df, "total_kwh") == [
        (0,),
        (495081.013,),
        (2784360.255,),
    ]
    (csv_path,) = Path(out_dir, "hourly_consumption_csv").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "ts,total_kwh,year_month",
        "2019-03-01 00:00:00,495081.013,2019-03",
        "2021-01-31 23:00:00,2784360.255,2021-01",
        "2021-03-01 00:00:00,0.0,2021-03",
    ]
    run_summary = summary(out_dir, "hourly_consumption")
    assert [run_summary[name] for name in ("hourly_rows", "nodes", "last_date")] == [
        3,
        2,
        "2021-03-01",
    ]


def test_date_range_includes_end_date_and_empty_months(spark, inputs):
    monthly_df = integration.monthly_totals_in_range(
        spark, inputs, date(2020, 1, 1), date(2021, 3, 1)
    )
    assert collect_sorted_rows(monthly_df, "year_month", "total_kwh") == [
        ("2021-01", 2784360.255),
        ("2021-02", 0),
        ("2021-03", 0),
    ]


def test_computes_share_of_national_consumption(spark, inputs):
    shares_df = integration.national_share(spark, inputs)
    assert collect_sorted_rows(shares_df) == [
        (2019, 0.4951, 126051, 0.0004),
        (2021, 2.7844, 131300, 0.0021),
    ]


def test_invalid_forecasts_are_reported_and_produce_no_rows(spark, inputs, out_dir):
    forecast_df = integration.weather_forecast_ingest(spark, inputs, out_dir)
    measures = collect_sorted_rows(
        forecast_df, "payload_id", "position", "air_temp_c", "wind_speed_ms"
    )
    assert measures == [(1, 1, -2, None), (1, 2, None, 4.5)]
    problems = read_stored_rows(out_dir, "bad_forecasts", "payload_id", "problem")
    assert problems == [(2, "not_a_forecast"), (3, "bad_entry"), (4, "empty")]


def test_latest_valid_forecast_is_resampled_to_local_hours(spark, inputs):
    hourly_rows = collect_sorted_rows(
        grid.forecast_hourly_grid(spark, inputs), "time_local", "air_temp_c"
    )
    assert hourly_rows == [
        (datetime(2024, 3, 31, hour), temp_c)
        for hour, temp_c in [(1, -2), (3, -2), (4, None)]
    ]


def test_annual_table_pivots_available_metrics_and_is_overwritten_on_rerun(
    spark, inputs, out_dir
):
    integration.annual_integration(spark, inputs, out_dir)
    annual_df = integration.annual_integration(spark, inputs, out_dir)
    annual_rows = collect_sorted_rows(
        annual_df, "year", "hourly_readings", "import_gwh", "export_gwh"
    )
    assert annual_rows == [(2019, 1, 15, None), (2021, 2, None, None)]
    by_metric_df = spark.read.parquet(f"{out_dir}/annual_by_metric")
    assert by_metric_df.columns[4:] == [
        "import_gwh",
        "net_consumption_gwh",
        "solar_power_gwh",
    ]
    assert len(read_stored_rows(out_dir, "weather_forecast")) == 2
    assert read_stored_rows(
        out_dir, "bad_national_responses", "payload_id", "problem"
    ) == [(3, "html"), (4, "empty")]
    assert summary(out_dir, "annual_integration")["success"]


def test_corrupt_external_data_is_reported_without_aborting_run(spark, inputs, out_dir):
    for name in ("weather_payloads", "national_payloads"):
        Path(inputs, f"{name}.parquet", "broken.parquet").write_text(
            "made up for the test, and no Parquet file"
        )
    annual_df = integration.annual_integration(spark, inputs, out_dir)
    assert collect_sorted_rows(
        annual_df, "year", "total_gwh", "net_consumption_gwh"
    ) == [(2019, 0.4951, None), (2021, 2.7844, None)]
    run_summary = summary(out_dir, "annual_integration")
    assert not run_summary["success"]
    assert sorted(run_summary["failed_steps"]) == [
        "national_balance_ingest",
        "weather_forecast_ingest",
    ]


def test_dashboard_refresh_writes_all_tables(spark, inputs, out_dir):
    headline_df = integration.dashboard_refresh(spark, inputs, out_dir)
    assert collect_sorted_rows(headline_df) == [
        (2, 0, 1, 50, 3.28, date(2019, 3, 1), date(2021, 3, 1))
    ]
    row_counts = {
        table.name: len(read_stored_rows(table.parent, table.name))
        for table in Path(out_dir, "dashboard").iterdir()
    }
    assert row_counts == {
        "headline": 1,
        "hourly_series": 3,
        "monthly_series": 25,
        "anomaly_type_counts": 4,
        "node_details": 2,
        "national_context": 2,
        "weather": 2,
    }

    filtered_headline_df = integration.dashboard_refresh(
        spark, inputs, out_dir, first_day="2021-01-01"
    )
    assert collect_sorted_rows(filtered_headline_df, "total_gwh") == [(3.28,)]
    assert len(read_stored_rows(out_dir, "dashboard/monthly_series")) == 3


def test_refresh_propagates_new_file_to_report_and_dashboard(spark, inputs, out_dir):
    refresh.refresh_outputs(spark, inputs, out_dir)
    for table, rows in make_archive_tables(
        {"c.txt": ["header", "c;01.06.2022;1 000 000"]}
    ).items():
        append_to_table(inputs, table, rows)
    assert collect_sorted_rows(
        refresh.refresh_outputs(spark, inputs, out_dir), "nodes", "total_gwh"
    ) == [(3, 4.28)]
    assert read_stored_rows(out_dir, "quality_report/nodes", "node") == [
        ("a",),
        ("b",),
        ("c",),
    ]
