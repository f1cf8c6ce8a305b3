"""Shortest paths on an undirected graph whose links are mostly local.

Propagating labels one hop per Spark job would take one job per level of the graph. Instead, the links
are partitioned into blocks of bounded size. A task propagates labels through its entire block, and Spark
exchanges them between blocks until they converge. The number of passes then depends only on how often a path
crosses a block boundary. Each link is therefore co-located with the largest surrounding subgraph that fits
in a block: its ``region``, or else a connected part of that region.

``links`` has the columns ``a``, ``b`` and ``region``. Regions affect only performance, never the result.
"""

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from meterloom.operators.components import (
    iter_contractions,
    replace_with_leaders,
    leaders_of_links,
)
from meterloom.operators.joins import join_lookup, union_tables
from meterloom.operators.lineage import checkpoint, stage

LINKS_PER_BLOCK = 100_000


def _assign_subgraphs(
    links: DataFrame, group_col: str, links_per_block: int
) -> DataFrame:
    """Assign one subgraph id (``piece``) to each group that fits in a block. Other links keep their current id."""
    with_counts = join_lookup(
        links,
        links.groupBy(group_col).count(),
        group_col,
        spread_by="b",
        key_rows="count",
    )
    subgraph_id = when(
        col("count") <= links_per_block, xxhash64(group_col, "count")
    ).otherwise(col("piece"))
    return stage(with_counts.withColumn("piece", subgraph_id).select(links.columns))


def _assign_blocks(links: DataFrame, links_per_block: int) -> DataFrame:
    links = stage(
        links.selectExpr(
            "a", "b", "xxhash64(region) AS region", "CAST(NULL AS bigint) AS piece"
        )
    )
    links = _assign_subgraphs(links, "region", links_per_block)
    num_links, num_assigned = links.agg(count("*"), count("piece")).first()
    remaining = links.filter("piece IS NULL").selectExpr(
        "a", "b", "a AS leader", "xxhash64(a, b) AS piece"
    )
    for mapping in (
        iter_contractions(remaining, leaders_of_links)
        if num_assigned < num_links
        else ()
    ):
        remaining = _assign_subgraphs(
            replace_with_leaders(remaining, "leader", mapping),
            "leader",
            links_per_block,
        )
    num_blocks = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_links / links_per_block),
    )
    subgraphs = union_tables(links.filter("piece IS NOT NULL"), remaining)
    return subgraphs.select(pmod("piece", lit(num_blocks)).alias("block"), "a", "b")


def _settle_blocks(links: DataFrame, offers: DataFrame) -> DataFrame:
    """Find each vertex's best label within its block, running Dijkstra from the candidate labels in ``offers``."""

    def run_dijkstra(key: tuple, links: pa.Table, offers: pa.Table) -> pa.Table:
        neighbours = defaultdict(list)
        for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
            neighbours[a].append(b)
            neighbours[b].append(a)
        queue = [
            (len(candidate["label"]), candidate["label"], candidate["vertex"])
            for candidate in offers.to_pylist()
        ]
        heapq.heapify(queue)
        labels = dict.fromkeys(neighbours)
        while queue:
            _, label, vertex = heapq.heappop(queue)
            if labels[vertex] is not None:
                continue
            labels[vertex] = label
            for neighbour in neighbours[vertex]:
                if labels[neighbour] is None:
                    heapq.heappush(
                        queue, (len(label) + 1, [neighbour, *label], neighbour)
                    )
        return pa.table(
            {
                "block": pa.repeat(key[0], len(labels)),
                "vertex": pa.array(labels.keys(), pa.string()),
                "label": pa.array(labels.values(), pa.list_(pa.string())),
            }
        )

    offers = offers.select(col("block").alias("offered_to"), "vertex", "label")
    blocks = links.groupBy("block").cogroup(offers.groupBy("offered_to"))
    return blocks.applyInArrow(
        run_dijkstra, "block bigint, vertex string, label array<string>"
    )


def shortest_paths(
    links: DataFrame, sources: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return each reachable ``vertex`` in ``links`` with the shortest ``path`` from its nearest source.

    Ties between equally short paths are broken by choosing the smallest predecessor of each vertex.
    """
    links = _assign_blocks(links, links_per_block)
    # A vertex has one row per block it belongs to. Its label is the reversed path.
    candidate = when(isnotnull("label"), struct(size("label"), "label", "block"))
    best = F.min(candidate).over(Window.partitionBy("vertex"))
    endpoints = links.select("block", explode(array("a", "b")).alias("vertex"))
    source_vertices = join_lookup(
        endpoints, sources, "vertex", "left_semi", spread_by="block"
    )
    labels = _settle_blocks(links, source_vertices.withColumn("label", array("vertex")))
    while True:
        state = checkpoint(labels.withColumn("best", best))
        stale_blocks = (
            state.filter("label IS DISTINCT FROM best.label")
            .select("block")
            .distinct()
            .collect()
        )
        if not stale_blocks:
            return state.filter("block = best.block").select(
                "vertex", reverse("label").alias("path")
            )
        is_stale = col("block").isin([block for (block,) in stale_blocks])
        offers = state.filter(is_stale & isnotnull("best")).select(
            "block", "vertex", "best.label"
        )
        labels = (
            state.filter(~is_stale)
            .drop("best")
            .union(_settle_blocks(links.filter(is_stale), offers))
        )
