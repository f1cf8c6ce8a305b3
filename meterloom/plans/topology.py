"""Graph analysis of the grid model: referential integrity, islands and paths from each bus to its source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    nullif,
    struct,
    try_element_at,
    when,
)

from meterloom.functions.numbers import total
from meterloom.operators.components import connected_components
from meterloom.operators.graph import shortest_paths
from meterloom.operators.joins import join_lookup
from meterloom.operators.lineage import stage

SOURCE_BUS_TYPE = 3
IN_SERVICE = 1
OPEN = 0


def is_source() -> Column:
    """Return whether a bus is a supply point."""
    return col("bus_type") == SOURCE_BUS_TYPE


def get_in_service_branches(branches: DataFrame) -> DataFrame:
    """Return in-service branches, excluding self-loops, with endpoints sorted by name into ``a`` and ``b``."""
    in_service = branches.filter(
        (col("br_status") == IN_SERVICE) & (col("f_bus") != col("t_bus"))
    )
    return in_service.withColumns(
        {"a": least("f_bus", "t_bus"), "b": greatest("f_bus", "t_bus")}
    )


def links(buses: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the distinct in-service edges between known buses, with the area of bus ``a`` as ``region``."""
    edges = get_in_service_branches(branches).select("a", "b").distinct()
    regions = buses.select(col("bus_i").alias("a"), col("bus_area").alias("region"))
    return edges.join(buses.select(col("bus_i").alias("b")), "b", "left_semi").join(
        regions, "a"
    )


def check_referential_integrity(
    buses: DataFrame, branches: DataFrame, readings: DataFrame
) -> DataFrame:
    """Report unknown or null branch endpoints, buses without branches and metered nodes without a bus."""
    endpoints = branches.unpivot([], ["f_bus", "t_bus"], "side", "end").select(
        coalesce("end", "side").alias("name"),
        when(col("end").isNull(), "null_ends").otherwise("ends").alias("role"),
    )
    references = endpoints.union(buses.select("bus_i", lit("buses"))).union(
        readings.filter(col("node").isNotNull()).select("node", lit("readings"))
    )
    reference_counts = references.groupBy("name").agg(
        *(
            count_if(col("role") == role).alias(role)
            for role in ("null_ends", "ends", "buses", "readings")
        )
    )
    is_unknown_bus = col("buses") == 0
    findings = reference_counts.select(
        "name",
        when(is_unknown_bus, col("ends")).alias("unknown_branch_end"),
        col("null_ends").alias("null_branch_end"),
        when(col("ends") == 0, col("buses")).alias("bus_without_branch"),
        when(is_unknown_bus, col("readings")).alias("node_without_bus"),
    )
    return (
        findings.unpivot("name", None, "kind", "occurrences")
        .filter(col("occurrences") > 0)
        .select("kind", "name", "occurrences")
    )


def compute_degrees(buses: DataFrame, branches: DataFrame) -> DataFrame:
    """Count in-service branches, open branches and distinct in-service neighbours per bus."""
    directed_edges = array(
        struct(col("f_bus").alias("bus"), col("t_bus").alias("neighbour")),
        struct(col("t_bus").alias("bus"), col("f_bus").alias("neighbour")),
    )
    counts = (
        branches.filter(col("f_bus") != col("t_bus"))
        .distinct()
        .select("br_status", inline(directed_edges))
        .groupBy("bus", "neighbour")
        .agg(
            count_if(col("br_status") == IN_SERVICE).alias("closed"),
            count_if(col("br_status") == OPEN).alias("open"),
        )
        .groupBy("bus")
        .agg(
            F.sum("closed").alias("degree"),
            F.sum("open").alias("open_branches"),
            count_if(col("closed") > 0).alias("neighbours"),
        )
    )
    return buses.select(col("bus_i").alias("bus")).join(counts, "bus", "left").fillna(0)


def find_islands(buses: DataFrame, branches: DataFrame) -> DataFrame:
    """Label each bus with its island (connected component) and its size, source count, loop count and status.

    An island is identified by its smallest bus name.
    """
    edges = links(buses, branches)
    edge_counts = edges.groupBy(col("a").alias("vertex")).agg(count("*").alias("links"))
    members = stage(
        buses.select(col("bus_i").alias("vertex"), "bus_type")
        .join(connected_components(edges, "region"), "vertex", "left")
        .join(edge_counts, "vertex", "left")
        .select(
            col("vertex").alias("bus"),
            coalesce("leader", "vertex").alias("leader"),
            "bus_type",
            "links",
        )
    )
    island_stats = members.groupBy("leader").agg(
        F.min("bus").alias("island"),
        count("*").alias("island_buses"),
        count_if(is_source()).alias("sources"),
        (total("links") - count("*") + 1).alias("loops"),
    )
    status = (
        when(col("sources") == 0, "unsupplied")
        .when(col("sources") > 1, "multi_source")
        .when(col("loops") > 0, "meshed")
        .otherwise("radial")
    )
    return join_lookup(
        members, island_stats, "leader", spread_by="bus", key_rows="island_buses"
    ).select("bus", *island_stats.drop("leader").columns, status.alias("status"))


def find_paths_to_sources(buses: DataFrame, branches: DataFrame) -> DataFrame:
    """Find the shortest in-service ``path`` from a source to each bus, or null if the bus is unreachable."""
    sources = buses.filter(is_source()).select(col("bus_i").alias("vertex"))
    paths = shortest_paths(links(buses, branches), sources).withColumnRenamed(
        "vertex", "bus_i"
    )
    return (
        buses.join(paths, "bus_i", "left")
        .withColumn("path", when(is_source(), array("bus_i")).otherwise(col("path")))
        .select(
            col("bus_i").alias("bus"),
            (array_size("path") - 1).alias("hops"),
            try_element_at("path", lit(-2)).alias("upstream_bus"),
            get("path", 0).alias("source_bus"),
            "path",
        )
    )


def locate_faults(outages: DataFrame, paths: DataFrame) -> DataFrame:
    """Locate each outage's fault at the lowest common ancestor of its down nodes, ignoring nodes without a path."""
    down_nodes = outages.select(
        "area", "first_hour", "last_hour", explode_outer("nodes_down").alias("bus")
    )
    # In a tree, the common prefix of the lexicographically first and last paths is common to all of them.
    common_prefix = array_intersect(F.min("path"), F.max("path"))
    faults = (
        down_nodes.join(paths, "bus", "left")
        .groupBy("area", "first_hour", "last_hour")
        .agg(
            count("path").alias("located_nodes"),
            try_element_at(common_prefix, lit(-1)).alias("fault_bus"),
            nullif(array_size(common_prefix) - 1, lit(-1)).alias("fault_hops"),
        )
    )
    subtree_sizes = (
        paths.select(explode("path").alias("fault_bus")).groupBy("fault_bus").count()
    )
    return faults.join(subtree_sizes, "fault_bus", "left").select(
        *faults.columns, col("count").alias("buses_behind")
    )
