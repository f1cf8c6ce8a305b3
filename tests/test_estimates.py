"""Tests that sketch-based estimates stay within their error bounds relative to exact results."""

import numpy as np
import pandas as pd
import pytest

from meterloom.jobs import grid, quality
from tests.comparison import run_sql

RANK_ERROR = 0.005


@pytest.fixture(params=["sample", "rough"])
def feed_dir(request, samples, rough_dir):
    return rough_dir if request.param == "rough" else str(samples / "sf0.1")


def assert_quantiles(values: np.ndarray, estimates: dict[float, float]) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert (values <= estimate).mean() >= quantile - RANK_ERROR and (
            values < estimate
        ).mean() <= quantile + RANK_ERROR


def test_monthly_area_load_quantiles_are_within_rank_error(spark, feed_dir):
    sql = """
        SELECT bus_area AS area, strftime(ts, '%Y-%m') AS year_month, list(kwh) AS sizes
        FROM readings JOIN buses ON node = bus_i
        WHERE isfinite(kwh) AND ts IS NOT NULL AND bus_area IS NOT NULL GROUP BY ALL
    """
    estimates = grid.area_load_quantiles_approx(spark, feed_dir).toPandas()
    for row in estimates.merge(
        run_sql(feed_dir, sql).to_pandas(), "outer"
    ).itertuples():
        assert (row.value_count, row.min_kwh, row.max_kwh) == (
            len(row.sizes),
            row.sizes.min(),
            row.sizes.max(),
        )
        assert_quantiles(
            row.sizes, {0.5: row.p50_kwh, 0.95: row.p95_kwh, 0.99: row.p99_kwh}
        )


def test_daily_arrival_delay_quantiles_are_within_rank_error(spark, feed_dir):
    sql = """
        SELECT received_at::DATE AS day, list((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS delays
        FROM (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL) GROUP BY ALL
    """
    estimates = quality.arrival_delay_quantiles_approx(spark, feed_dir).toPandas()
    for row in estimates.merge(
        run_sql(feed_dir, sql).to_pandas(), "outer"
    ).itertuples():
        assert (row.messages, row.max_delay_s) == (len(row.delays), row.delays.max())
        assert_quantiles(
            row.delays,
            {0.5: row.p50_delay_s, 0.9: row.p90_delay_s, 0.99: row.p99_delay_s},
        )


def test_daily_and_weekly_active_node_counts_are_within_tolerance(spark, feed_dir):
    sql = "SELECT ts::DATE AS day, node, count(*) AS n FROM readings WHERE node NOT NULL AND ts NOT NULL GROUP BY ALL"
    exact = run_sql(feed_dir, sql).to_pandas()
    estimates = quality.daily_active_nodes_approx(spark, feed_dir).collect()
    assert sorted(row.day for row in estimates) == sorted(set(exact.day))
    for row in estimates:
        day_df = exact[exact.day == row.day]
        week_df = exact[exact.day.between(row.day - pd.Timedelta(days=6), row.day)]
        assert row.row_count == day_df.n.sum()
        assert row.active_nodes == pytest.approx(len(day_df), rel=0.05, abs=2)
        assert row.active_nodes_7d == pytest.approx(
            week_df.node.nunique(), rel=0.05, abs=2
        )
