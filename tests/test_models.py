"""Test that the trained models beat simple baselines on holdout data, without data leakage."""

from datetime import datetime
from functools import partial

import numpy as np
import pytest

from meterloom.jobs import learning
from meterloom.jobs.shared_sql import FEED, NODE_AREAS
from meterloom.models.fault_causes import build_ticket_features
from meterloom.session import run_concurrently
from meterloom.sources.tables import read_tables
from tests.comparison import assert_same_rows, run_sql
from tests.rough_grid import generate_dirty_grid_data
from tests.tables import (
    at,
    hourly_readings,
    collect_sorted_rows,
    read_stored_rows,
    summary,
    write_tables,
)

HOLDOUT_WEEK_START = datetime(2024, 4, 8)
HOLDOUT_TICKETS_START = datetime(2024, 4, 1)


@pytest.fixture(scope="module")
def sample_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def with_and_without_tampering(spark, rough_dir, tmp_path_factory):
    """Return a function that runs a job on the dirty grid data and on a copy with one table's rows modified."""

    def run(job, table, transform_row):
        grid = generate_dirty_grid_data(seed=1)
        tampered_dir = write_tables(
            tmp_path_factory.mktemp("tampered"),
            **grid | {table: map(transform_row, grid[table])},
        )
        return run_concurrently(
            spark,
            *(partial(job, spark, data_dir) for data_dir in (rough_dir, tampered_dir)),
        )

    return run


def with_other_future(row: tuple) -> tuple:
    reading_id, node, ts, kwh, received_at = row
    return (
        reading_id,
        node,
        ts,
        1000.0 * (ts.hour == 3) if ts and ts >= HOLDOUT_WEEK_START else kwh,
        received_at,
    )


def with_other_answer(ticket: tuple) -> tuple:
    is_holdout = ticket[2] and ticket[2] >= HOLDOUT_TICKETS_START
    return *ticket[:4], "outage" if is_holdout else ticket[4], "another made-up note"


def test_load_forecasts_beat_hourly_mean_baseline(spark, sample_dir, out_dir):
    forecasts = (
        learning.node_load_forecast(spark, sample_dir, out_dir).toPandas().dropna()
    )
    errors = (
        forecasts[["forecast_kwh", "baseline_kwh"]]
        .sub(forecasts.actual_kwh, axis=0)
        .abs()
        .groupby(forecasts.node)
        .sum()
    )
    ratios = (errors.forecast_kwh / errors.baseline_kwh)[errors.baseline_kwh > 0]
    assert len(ratios) >= 30 and ratios.median() <= 0.8
    assert summary(out_dir, "node_load_forecast")[
        "median_error_ratio"
    ] == pytest.approx(ratios.median(), abs=0.01)


def test_load_forecasts_cover_holdout_week_without_leakage(
    with_and_without_tampering, rough_dir
):
    original, tampered = with_and_without_tampering(
        learning.node_load_forecast, "readings", with_other_future
    )
    assert_same_rows(
        original.drop("actual_kwh").toArrow(), tampered.drop("actual_kwh").toArrow()
    )
    assert np.isfinite(original.toPandas().forecast_kwh).all()
    sql = f"""
        WITH {FEED},
        loads AS (
            SELECT node, date_trunc('hour', ts) AS hour, avg(kwh) AS kwh FROM feed WHERE kwh IS NOT NULL GROUP BY ALL
        ),
        history AS (FROM loads WHERE hour < '{HOLDOUT_WEEK_START}'),
        week AS (
            SELECT node, TIMESTAMP '{HOLDOUT_WEEK_START}' + to_hours(unnest(range(168))) AS hour_start
            FROM history GROUP BY node HAVING count(*) >= 336
        )
        SELECT *, (SELECT kwh FROM loads WHERE node = week.node AND hour = hour_start) AS actual_kwh,
               (SELECT coalesce(avg(kwh) FILTER (hour(hour) = hour(hour_start)), avg(kwh))
                FROM history WHERE node = week.node) AS baseline_kwh
        FROM week
    """
    assert_same_rows(original.drop("forecast_kwh").toArrow(), run_sql(rough_dir, sql))


def test_load_forecasts_handle_missing_weather_zero_load_and_spikes(spark, tables):
    periodic_load = [1.0 + hour % 24 for hour in range(336)]
    readings = hourly_readings(
        dead=[0] * 336, short=periodic_load[1:], spiky=[*periodic_load[:-1], 1e6]
    )
    forecasts = learning.node_load_forecast(
        spark, tables(readings=readings), first_day="2024-01-15"
    )
    values = [
        kwh
        for _, _, kwh in collect_sorted_rows(
            forecasts, "node", "hour_start", "forecast_kwh"
        )
    ]
    assert values == pytest.approx([0] * 168 + periodic_load[:168], abs=0.1)


def test_predicted_peak_hours_capture_peak_load(spark, sample_dir):
    captured = (
        learning.area_peak_hour_forecast(spark, sample_dir).toPandas().captured.dropna()
    )
    assert len(captured) >= 100 and captured.median() >= 0.92


def test_peak_hours_are_scored_on_holdout_week_without_leakage(
    with_and_without_tampering, rough_dir
):
    original, tampered = with_and_without_tampering(
        learning.area_peak_hour_forecast, "readings", with_other_future
    )
    assert collect_sorted_rows(
        original, "area", "day", "predicted_hour"
    ) == collect_sorted_rows(tampered, "area", "day", "predicted_hour")
    sql = f"""
        WITH {FEED}, {NODE_AREAS}
        SELECT area, ts::DATE AS day, hour(ts) AS hour, sum(kwh) AS kwh
        FROM current JOIN node_areas USING (node) WHERE kwh IS NOT NULL GROUP BY ALL
    """
    loads = run_sql(rough_dir, sql).to_pandas()
    for row in original.collect():
        day_loads = loads[(loads.area == row.area) & (loads.day == row.day)]
        peak_kwh = max(day_loads.kwh, default=None)
        predicted_hour_kwh = day_loads.kwh[day_loads.hour == row.predicted_hour].sum()
        assert row.actual_peak_kwh == pytest.approx(peak_kwh)
        assert row.captured == pytest.approx(
            predicted_hour_kwh / peak_kwh if peak_kwh and peak_kwh > 0 else None
        )


def test_four_clusters_explain_most_load_shape_variance(spark, sample_dir, out_dir):
    sql = f"WITH {FEED} SELECT node, hour(ts) AS hour, median(kwh) AS kwh FROM feed WHERE kwh > 0 GROUP BY ALL"
    medians = (
        run_sql(sample_dir, sql)
        .to_pandas()
        .pivot(index="node", columns="hour", values="kwh")
        .dropna()
    )
    shapes = medians.div(medians.sum(axis=1), axis=0).sort_index()
    assignments = (
        learning.load_shape_clusters(spark, sample_dir, out_dir)
        .toPandas()
        .set_index("node")
        .sort_index()
    )

    assert list(assignments.index) == list(shapes.index) and set(
        assignments.cluster
    ) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        shapes - shapes.groupby(assignments.cluster).transform("mean"), axis=1
    )
    np.testing.assert_allclose(assignments.distance, distances, atol=1e-12)
    np.testing.assert_allclose(assignments.peak_share, shapes.max(axis=1))
    assert (distances**2).sum() <= 0.25 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()
    centroids = [
        shape
        for _, shape in read_stored_rows(
            out_dir, "cluster_shapes", "cluster", "mean_shape"
        )
    ]
    np.testing.assert_allclose(centroids, shapes.groupby(assignments.cluster).mean())


def test_load_shapes_are_scale_invariant(spark, tables):
    daily_profile = [1.0 + hour for hour in range(24)]
    readings = hourly_readings(
        small=daily_profile,
        large=[1024 * kwh for kwh in daily_profile],
        partial=[0, *daily_profile[1:]],
    )
    assignments = collect_sorted_rows(
        learning.load_shape_clusters(spark, tables(readings=readings))
    )
    assert assignments == [("large", 0, 0.08, 0), ("small", 0, 0.08, 0)]


def test_fault_classifier_beats_majority_class_baseline(spark, sample_dir, out_dir):
    labelled = (
        learning.fault_cause_classifier(spark, sample_dir, out_dir)
        .toPandas()
        .dropna(subset="cause")
    )
    accuracy = (labelled.cause == labelled.predicted_cause).mean()
    assert (
        len(labelled) >= 100
        and accuracy >= labelled.cause.value_counts(normalize=True).max() + 0.2
    )
    assert summary(out_dir, "fault_cause_classifier") == {
        "tickets": len(labelled),
        "accuracy": pytest.approx(accuracy),
    }


def test_ticket_features_cover_full_duration_of_long_faults(spark, tables):
    readings = hourly_readings(n=[0.0] * 40 * 24 + [1.0] * 20 * 24)
    spans = [
        (5, 50 * 24 + 7),
        (-100, 70 * 24),
        (23, 24),
        (61 * 24, 99 * 24),
        (0, 7_000 * 365 * 24),
    ]
    tickets = [
        (ticket_id, "n", at(start + 0.5), at(end + 0.5))
        for ticket_id, (start, end) in enumerate(spans)
    ]
    inputs = read_tables(
        spark,
        tables(fault_tickets=tickets, readings=readings),
        "fault_tickets",
        "readings",
        "buses",
    )
    for (start, end), row in zip(
        spans,
        build_ticket_features(*inputs).orderBy("ticket_id").collect(),
        strict=True,
    ):
        reported_hours = [hour for hour in range(60 * 24) if start <= hour <= end]
        zero_count = sum(hour < 40 * 24 for hour in reported_hours)
        hour_counts = row.features.toArray()[10:15] * (end - start + 1)
        assert hour_counts == pytest.approx(
            [len(reported_hours), zero_count, 0, 0, len(reported_hours) - zero_count]
        )


def test_non_training_tickets_are_classified_without_note_or_label_leakage(
    with_and_without_tampering, rough_dir
):
    original, tampered = with_and_without_tampering(
        learning.fault_cause_classifier, "fault_tickets", with_other_answer
    )
    assert_same_rows(original.drop("cause").toArrow(), tampered.drop("cause").toArrow())
    assert all(
        cause and 0 <= confidence <= 1
        for cause, confidence in collect_sorted_rows(
            original, "predicted_cause", "confidence"
        )
    )
    sql = f"""
        SELECT DISTINCT ticket_id, cause FROM fault_tickets
        WHERE node IS NOT NULL AND started_at IS NOT NULL AND (cause IS NULL OR started_at >= '{HOLDOUT_TICKETS_START}')
    """
    assert_same_rows(
        original.select("ticket_id", "cause").toArrow(), run_sql(rough_dir, sql)
    )


@pytest.mark.parametrize(("known_cause", "confidence"), [("outage", 1), (None, None)])
def test_fault_classifier_handles_fewer_than_two_classes(
    spark, tables, known_cause, confidence
):
    data_dir = tables(
        fault_tickets=[(1, "n", at(0), None, known_cause), (2, "n", at(5), at(1), None)]
    )
    assert collect_sorted_rows(learning.fault_cause_classifier(spark, data_dir))[
        -1
    ] == (2, None, known_cause, confidence)
