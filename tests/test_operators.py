"""Test the operators against brute-force reference implementations."""

import statistics
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id

from meterloom.operators import clipping, graph, zero_runs
from meterloom.operators.components import (
    connected_components,
    iter_contractions,
    leaders_of_links,
)
from meterloom.operators.interpolation import fill_hourly_gaps, interpolate_marked
from meterloom.operators.joins import join_lookup, prefilter_by_keys
from meterloom.operators.lineage import (
    checkpoint,
    scratch_scope,
    stage,
    stage_and_clean_up,
)
from meterloom.operators.medians import compute_exact_medians
from meterloom.operators.ordering import with_global_row_number
from meterloom.operators.rolling import find_rolling_outliers
from meterloom.session import run_concurrently
from meterloom.sources.tables import read_table
from tests.tables import at, feed_rows, hourly_readings, collect_sorted_rows


@pytest.fixture
def series(spark, tables):
    """Return a function that builds a DataFrame from feed rows."""
    return lambda rows: read_table(spark, tables(readings=rows), "readings")


def brute_force_runs(rows: list[tuple]) -> list[tuple]:
    runs = []
    for node, node_rows in groupby(
        sorted(rows, key=lambda row: (row[1], row[2], row[0])), key=lambda row: row[1]
    ):
        segments = [
            list(segment)
            for _, segment in groupby(node_rows, key=lambda row: row[3] == 0)
        ]
        for segment in segments:
            if segment[0][3] == 0 and len(segment) > 6:
                first_id, _, first_ts, *_ = segment[0]
                runs.append(
                    (
                        node,
                        first_id,
                        first_ts,
                        segment[-1][2],
                        len(segment),
                        segment is segments[-1],
                    )
                )
    return sorted(runs)


def test_zero_runs_handle_day_boundaries_duplicates_and_timestamp_ties(series):
    rng = Random(4)
    ids = iter(rng.sample(range(-(2**18), 2**18), 4000))
    rows = [
        (
            next(ids),
            f"{hours} {zero_rate}",
            at(rng.randrange(hours)),
            0 if rng.random() < zero_rate else rng.choice([1, None]),
        )
        for hours in (1, 30, 400, 9000)
        for zero_rate in (0, 0.7, 0.95, 1)
        for _ in range(200)
    ]
    rows += rng.choices(rows, k=300)
    assert collect_sorted_rows(
        zero_runs.find_long_zero_runs(series(rows))
    ) == brute_force_runs(rows)


def brute_force_clipping(values: list[float], max_passes: int) -> tuple:
    sizes = [len(values)]
    while len(sizes) <= max_passes and len(set(values)) > 1:
        mean, std = statistics.mean(values), statistics.stdev(values)
        values = [value for value in values if abs(value - mean) <= 3 * std]
        if len(values) == sizes[-1]:
            break
        sizes.append(len(values))
    final_std = statistics.stdev(values) if len(values) > 1 else None
    return (
        len(sizes) - 1,
        sizes[0] - sizes[:2][-1],
        sizes[0] - sizes[-1],
        sizes[-1],
        statistics.mean(values),
        final_std,
    )


def test_sigma_clipping_stops_at_convergence_or_max_passes(series):
    values_by_node = {
        "nested": [1.0, 2.0] * 20 + [10.0**power for power in range(2, 14, 2)],
        "flat_after_one": [0.1] * 30 + [-50.0],
        "calm": [1.0, 2.0, 3.0],
        "lone": [4.0],
    }
    result = collect_sorted_rows(
        clipping.iterative_sigma_clip(
            series(hourly_readings(**values_by_node)), max_passes=3
        )
    )
    assert result == [
        pytest.approx((node, *brute_force_clipping(values_by_node[node], 3)))
        for node in sorted(values_by_node)
    ]


@pytest.mark.parametrize(("days", "sigmas"), [(2, 1.0), (7, 3.0)])
def test_rolling_outliers_keep_precision_after_extreme_value(series, days, sigmas):
    rng = Random(days)
    half_hour_slots = sorted(rng.sample([*range(1400), *range(1800, 2400)], 700))
    points = [
        (
            slot / 2,
            1e6 + slot // 900 * 5 + rng.uniform(-1, 1) * rng.choice([1] * 60 + [3]),
        )
        for slot in half_hour_slots
    ]
    points[50] = (points[50][0], 1e13)
    expected = []
    for hour, kwh in points:
        history = [
            value
            for prior_hour, value in points
            if hour - 24 * days <= prior_hour < hour
        ]
        if len(history) > 1 and abs(
            kwh - statistics.fmean(history)
        ) > sigmas * statistics.stdev(history):
            expected.append(
                (
                    at(hour),
                    len(history),
                    pytest.approx(statistics.stdev(history), rel=1e-7),
                )
            )
    outliers = find_rolling_outliers(
        series(feed_rows(("n", *point) for point in points)), days, sigmas
    )
    assert len(expected) > 5
    assert (
        collect_sorted_rows(outliers, "ts", "history_count", "rolling_std") == expected
    )


def test_marked_values_are_interpolated_across_gaps_of_any_length(series):
    points = [
        ("n", 0, 99.0),
        ("n", 1, 10.0),
        ("n", 26, 99.0),
        ("n", 30, None),
        ("n", 76, 99.0),
        ("n", 101, 30.0),
    ]
    marked_df = series(feed_rows([*points, ("n", 200, 99.0)])).withColumn(
        "bad", col("kwh").eqNullSafe(99)
    )
    cleaned_rows = collect_sorted_rows(
        interpolate_marked(marked_df, "bad"), "ts", "clean_kwh"
    )
    assert [kwh for _, kwh in cleaned_rows] == [10, 10, 15, None, 25, 30, 30]


def test_only_short_gaps_are_filled(series):
    loads = series(
        feed_rows([("n", 0, 1.0), ("n", 3, 4.0), ("n", 7, 0.0)])
    ).withColumnRenamed("ts", "hour_start")
    filled_rows = collect_sorted_rows(
        fill_hourly_gaps(loads, max_gap_hours=2), "hour_start", "kwh"
    )
    assert filled_rows == [
        (at(hour), kwh) for hour, kwh in enumerate([1, 2, 3, 4, None, None, None, 0])
    ]


def brute_force_paths(edges: list[tuple], sources: list[str]) -> dict[str, list[str]]:
    neighbours = defaultdict(set)
    for a, b, _ in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    paths, frontier = {source: [source] for source in sources}, set(sources)
    while frontier:
        next_frontier = (
            set().union(*(neighbours[vertex] for vertex in frontier)) - paths.keys()
        )
        paths |= {
            vertex: [*paths[min(neighbours[vertex] & frontier)], vertex]
            for vertex in next_frontier
        }
        frontier = next_frontier
    return paths


@pytest.mark.parametrize("links_per_block", [60, 10**6])
def test_graph_results_are_independent_of_block_size(spark, links_per_block):
    rng = Random(2)
    mesh = [
        (
            f"m{rng.randrange(40)}",
            f"n{rng.randrange(40)}",
            rng.choice([1, 1, 1, 2, None]),
        )
        for _ in range(130)
    ]
    chain = [(f"c{step}", f"c{step + 1}", 10 + step // 50) for step in range(150)]
    edges = [*mesh, *chain, ("x", "y", 1)]
    edges_df = spark.createDataFrame(edges, "a string, b string, region bigint")
    sources = [mesh[0][0], mesh[1][1], "c150"]

    paths, components = run_concurrently(
        spark,
        lambda: graph.shortest_paths(
            edges_df,
            spark.createDataFrame(zip(sources), "vertex string"),
            links_per_block,
        ),
        lambda: connected_components(edges_df, "region"),
    )
    assert collect_sorted_rows(paths) == sorted(
        brute_force_paths(edges, sources).items()
    )
    vertices = sorted({vertex for edge in edges for vertex in edge[:2]})
    min_vertex_by_component = {
        component: vertex
        for vertex, component in reversed(collect_sorted_rows(components))
    }
    canonical_labels = [
        (vertex, min_vertex_by_component[component])
        for vertex, component in collect_sorted_rows(components)
    ]
    assert canonical_labels == [
        (vertex, min(brute_force_paths(edges, [vertex]))) for vertex in vertices
    ]


@pytest.mark.parametrize("region", [1, None])
def test_shortest_paths_converge_in_few_passes_when_chain_exceeds_block_size(
    spark, region
):
    vertices = [f"v{number}" for number in Random(1).sample(range(10**6), 301)]
    edges_df = spark.createDataFrame(
        [(a, b, region) for a, b in zip(vertices, vertices[1:])],
        "a string, b string, region bigint",
    )
    with patch.object(
        graph, "_settle_blocks", wraps=graph._settle_blocks
    ) as settle_blocks_spy:
        paths = graph.shortest_paths(
            edges_df,
            spark.createDataFrame([vertices[:1]], "vertex string"),
            links_per_block=250,
        )
    assert collect_sorted_rows(paths) == sorted(
        (vertex, vertices[: hops + 1]) for hops, vertex in enumerate(vertices)
    )
    assert settle_blocks_spy.call_count <= 6


def test_contraction_takes_logarithmic_passes_without_locality(spark):
    chain = stage(spark.range(1000).selectExpr("id AS a", "id + 1 AS b"))
    assert len(list(iter_contractions(chain, leaders_of_links))) <= 12


def test_medians_are_exact_for_groups_larger_than_the_sketch(series):
    rng = Random(3)
    groups = {
        f"size {size}": [rng.lognormvariate(0, 2) for _ in range(size)]
        for size in (1, 2, 3, 1000, 60_000)
    }
    groups["two levels"] = [1.0, 9.0] * 15_000
    medians = compute_exact_medians(
        series(hourly_readings(**groups)).repartition(4), ["node"], "kwh"
    )
    assert dict(medians.collect()) == {
        name: pytest.approx(statistics.median(values), rel=1e-12)
        for name, values in groups.items()
    }


def test_global_row_numbers_are_contiguous_across_partitions(spark, as_if_large):
    assert collect_sorted_rows(
        with_global_row_number(spark.range(500), desc("id"))
    ) == [(number, 500 - number) for number in range(500)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    df = spark.range(300).selectExpr("id", "nullif(least(id % 9, 4), 2) AS key")
    lookup_df = spark.range(1, 6).selectExpr("id AS key", "-id AS figure")
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, "key", how, spread_by="id")
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_salts_hot_key_above_broadcast_threshold(spark, as_if_large):
    df = spark.range(4000, numPartitions=1).selectExpr("id", "id DIV 3990 AS key")
    joined_df = join_lookup(df, spark.range(2).toDF("key"), "key", spread_by="id")
    assert (
        max(Counter(joined_df.select(spark_partition_id()).collect()).values())
        < 4000 / 3
    )


def test_only_hot_keys_are_salted_when_row_counts_are_known(spark, as_if_large):
    df = spark.range(150_000, numPartitions=1).selectExpr(
        "id", "least(id, 1000) AS key"
    )
    joined_df = join_lookup(
        df, df.groupBy("key").count(), "key", spread_by="id", key_rows="count"
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id()).agg(count("*")).collect()
    ]
    assert (
        joined_df.columns == ["key", "id", "count"]
        and sum(partition_sizes) == 150_000
        and max(partition_sizes) < 50_000
    )


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id", "nullif(id % 50000, 7) AS key")
    filtered_df = prefilter_by_keys(df, df.filter("id < 5000"), "key")
    assert (
        filtered_df.filter("id % 50000 < 5000").count() == 20_000
        and filtered_df.count() < 20_100
    )


def test_staged_result_survives_cleanup_of_intermediate_tables(spark, shared_dir):
    scratch_before = set(shared_dir.glob("scratch-*"))
    result = stage_and_clean_up(spark, lambda: stage(stage(spark.range(3))))
    assert (
        result.count() == 3
        and len(set(shared_dir.glob("scratch-*")) - scratch_before) == 1
    )


def test_stage_and_checkpoint_write_to_shared_dir(spark, shared_dir):
    assert all(str(shared_dir) in uri for uri in stage(spark.range(3)).inputFiles())
    checkpoints_before = set(shared_dir.rglob("rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(shared_dir.rglob("rdd-*")) - checkpoints_before
    assert checkpointed_df.count() == 3


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
        files = [Path(uri.removeprefix("file://")) for uri in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3
