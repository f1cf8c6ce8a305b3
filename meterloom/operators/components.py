"""Connected components by iterative graph contraction.

In each pass a task finds the components among the links in its partition and proposes each one's vertex
with the lowest hash as the leader. Every vertex is replaced by its lowest-hash proposed leader, and
self-loops are dropped. Regardless of partitioning, this removes a constant fraction of the vertices on
average, so the number of passes is logarithmic in a component's size and independent of its diameter.
Every grouping by vertex is pre-aggregated, so high-degree vertices do not cause skew.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from meterloom.operators.lineage import stage
from meterloom.session import register_module_by_value

register_module_by_value(__name__)

_MAX_EDGES_IN_MEMORY = 1_000_000


def find_component_roots(a: np.ndarray, b: np.ndarray, num_vertices: int) -> np.ndarray:
    """Return the lowest vertex in each zero-indexed vertex's component, given links between ``a`` and ``b``."""
    parent = np.arange(num_vertices)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return parent


def _find_leaders(links: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*links["a"].chunks, *links["b"].chunks]
    ).dictionary_encode()
    vertex_indices = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[vertex_indices] = np.concatenate(
        [links["draw_a"].to_numpy(), links["draw_b"].to_numpy()]
    )
    order = np.argsort(priorities)
    roots = find_component_roots(
        *np.argsort(order)[vertex_indices].reshape(2, -1), len(priorities)
    )
    vertices = endpoints.dictionary.take(order)
    return pa.record_batch(
        {
            "vertex": vertices,
            "leader": vertices.take(roots),
            "draw": priorities[order][roots],
        }
    )


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield _find_leaders(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _find_leaders(pa.Table.from_batches(buffer))


def _random_priority(seed: int, vertex_col: str) -> Column:
    return xxhash64(lit(seed), vertex_col)


def leaders_within_tasks(links: DataFrame, seed: int) -> DataFrame:
    """Propose leaders that merge all vertices connected within a partition."""
    vertex_type = links.schema["a"].dataType.simpleString()
    with_priorities = links.select(
        "a", "b", *(_random_priority(seed, end).alias(f"draw_{end}") for end in "ab")
    )
    return with_priorities.mapInArrow(
        _propose_leaders, f"vertex {vertex_type}, leader {vertex_type}, draw bigint"
    )


def leaders_of_links(links: DataFrame, seed: int) -> DataFrame:
    """Propose leaders that merge only adjacent vertices, so that merged subgraphs grow gradually."""
    leader = when(
        _random_priority(seed, "a") < _random_priority(seed, "b"), col("a")
    ).otherwise(col("b"))
    proposals = links.select(
        explode(array("a", "b")).alias("vertex"), leader.alias("leader")
    )
    return proposals.withColumn("draw", _random_priority(seed, "leader"))


def replace_with_leaders(
    df: DataFrame, column: str, leader_mapping: DataFrame
) -> DataFrame:
    """Replace the vertices in ``column`` with their leaders. AQE handles join skew from high-degree vertices."""
    joined = df.join(leader_mapping.toDF(column, "moved_to"), column, "left")
    return joined.withColumn(column, coalesce("moved_to", column)).select(df.columns)


def iter_contractions(
    links: DataFrame, propose: Callable[[DataFrame, int], DataFrame]
) -> Iterator[DataFrame]:
    """Yield each pass's mapping from remaining ``vertex`` to ``leader``. Expects materialised ``links``."""
    for seed in count():
        mapping = stage(
            propose(links, seed)
            .groupBy("vertex")
            .agg(min_by("leader", "draw").alias("leader"))
        )
        yield mapping
        remaining = replace_with_leaders(
            replace_with_leaders(links, "a", mapping), "b", mapping
        ).filter("a <> b")
        links = stage(
            remaining.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        if links.isEmpty():
            return


def connected_components(links: DataFrame, region_col: str | None = None) -> DataFrame:
    """Label each ``vertex`` in the endpoint columns ``a`` and ``b`` with its component's ``leader``.

    Endpoints must not be null. Links with the same ``region_col`` value are co-located, which saves passes.
    """
    partition_cols = [region_col] if region_col else []
    links = stage(
        links.hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols, "a")
        .select("a", "b")
    )
    *earlier_mappings, leaders = iter_contractions(links, leaders_within_tasks)
    for mapping in reversed(earlier_mappings):
        leaders = stage(replace_with_leaders(mapping, "leader", leaders))
    return leaders
