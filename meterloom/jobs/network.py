"""Grid model jobs: topology validation, supply paths and branch loading."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.operators.lineage import stage
from meterloom.plans import loading, topology
from meterloom.plans.operations import find_outage_windows
from meterloom.session import run_concurrently
from meterloom.sources.store import Store
from meterloom.sources.tables import read_tables


def topology_integrity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check referential integrity across branch endpoints, buses and metered nodes. Success means no findings."""
    store = Store(spark, out_dir)
    tables = read_tables(spark, data_dir, "buses", "branches", "readings")
    findings = store.write(
        "topology_findings", topology.check_referential_integrity(*tables)
    )
    counts_by_kind = dict(findings.groupBy("kind").count().collect())
    store.report("topology_integrity", success=not counts_by_kind, **counts_by_kind)
    return findings


def bus_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bus's in-service and open branches to identify dead ends, junctions and isolated buses."""
    return topology.compute_degrees(*read_tables(spark, data_dir, "buses", "branches"))


def grid_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the in-service grid's islands (connected components) and flag unsupplied, multi-source or meshed ones."""
    return topology.find_islands(*read_tables(spark, data_dir, "buses", "branches"))


def supply_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every bus back to the source that feeds it through in-service branches."""
    return topology.find_paths_to_sources(
        *read_tables(spark, data_dir, "buses", "branches")
    )


def outage_fault_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each area outage, find the most downstream bus that feeds all affected nodes (lowest common ancestor)."""
    outages, paths = run_concurrently(
        spark,
        lambda: find_outage_windows(*read_tables(spark, data_dir, "readings", "buses")),
        lambda: stage(supply_paths(spark, data_dir)),
    )
    return topology.locate_faults(outages, paths)


def _get_daily_peaks_and_feeders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    readings, branches = read_tables(spark, data_dir, "readings", "branches")
    node_day_loads, paths = run_concurrently(
        spark,
        lambda: stage(loading.compute_node_day_loads(readings)),
        lambda: stage(supply_paths(spark, data_dir)),
    )
    return loading.compute_daily_branch_peaks(
        node_day_loads, paths
    ), loading.compute_feeder_ratings(paths, branches)


def branch_peak_loading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the metered load downstream of each branch and compare its peak with the branch's rating."""
    return loading.compute_peak_loading(*_get_daily_peaks_and_feeders(spark, data_dir))


def cable_upgrade_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design_temp_c: float = -20.0,
    horizon_days: int = 365,
) -> DataFrame:
    """Rank cables and transformers by their projected loading at ``design_temp_c``, ``horizon_days`` ahead."""
    peaks, feeders = _get_daily_peaks_and_feeders(spark, data_dir)
    buses, weather_history = read_tables(spark, data_dir, "buses", "weather_history")
    projections = loading.project_peaks(
        peaks, buses, weather_history, design_temp_c, horizon_days
    )
    return Store(spark, out_dir).write(
        "cable_upgrade_plan", loading.rank_upgrades(projections, feeders)
    )
