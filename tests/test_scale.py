"""Tests for query plans at scale: scans, shuffle counts and hot key handling."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame

from meterloom.jobs import cleaning, grid, quality
from meterloom.jobs.catalog import JOBS
from meterloom.jobs.shared_sql import FEED
from meterloom.plans.scan import build_file_series
from meterloom.session import run_concurrently
from meterloom.sources.feed import current_readings
from meterloom.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql, load_reference_sql
from tests.event_log import measure_io
from tests.tables import at, hourly_readings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def final_plan(capsys):
    """Return a function that runs a query and returns its final physical plan."""

    def run_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def test_results_match_reference_sql_with_broadcast_disabled(spark, rough_dir):
    job_names = [
        "anomaly_scan",
        "node_quality_checks",
        "duplicate_readings",
        "plausible_range_check",
        "rolling_spike_queue",
        "totals_excluding_gappy_nodes",
        "regulator_submission",
        "readings_with_grid_state",
        "prosumer_feed_in",
        "area_node_rollup",
    ]
    results = run_concurrently(
        spark,
        *(
            partial(lambda job: job(spark, rough_dir).toArrow(), JOBS[name])
            for name in job_names
        ),
    )
    for name, result in zip(job_names, results):
        assert_same_rows(result, run_sql(rough_dir, load_reference_sql(name)))


def test_repeated_rows_and_timestamps_are_deduplicated_before_shuffle_by_day(
    spark, tables, tmp_path
):
    duplicate_rows = [(0, "copied", at(0), 1.0, at(1))] * 20_000
    stuck_clock_rows = [
        (100 + number, "stuck", at(0), float(number), at(number % 7))
        for number in range(20_000)
    ]
    data_dir = tables(
        readings=hourly_readings(plain=[1, 2, 3]) + duplicate_rows + stuck_clock_rows
    )

    current_df = current_readings(read_table(spark, data_dir, "readings"))
    assert measure_io(spark, tmp_path, current_df.collect).shuffled == 2 * 5
    expected = run_sql(data_dir, f"WITH {FEED} SELECT * FROM current")
    assert_same_rows(current_df.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    "job",
    [
        cleaning.spike_interpolation,
        grid.area_monthly_trend,
        grid.prosumer_feed_in,
        grid.temperature_sensitivity,
        quality.missing_timestamps,
    ],
)
def test_plan_branches_share_single_feed_scan(spark, rough_dir, final_plan, job):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*\bts#", final_plan(job(spark, rough_dir))
            )
        )
        == 1
    )


def test_daily_totals_add_no_shuffle_beyond_current_readings(
    spark, rough_dir, final_plan
):
    assert (
        final_plan(cleaning.node_daily_series(spark, rough_dir)).count("Exchange") == 2
    )


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, rough_dir, final_plan, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "ReadSchema: struct<node:string,ts:timestamp_ntz>" in final_plan(
        quality.gap_trend(spark, rough_dir)
    )
    assert "LessThan(kwh,0.0)" in final_plan(
        quality.negative_readings(spark, rough_dir)
    )
    assert "StringEndsWith(file_name,.txt)" in final_plan(
        build_file_series(read_table(spark, rough_dir, "file_lines"))
    )
