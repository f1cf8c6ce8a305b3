"""Jobs that ingest and audit the downloaded archive of meter files and topology exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterloom.operators.joins import join_lookup
from meterloom.plans import archive
from meterloom.sources import meter_files, topology_files
from meterloom.sources.store import Store
from meterloom.sources.tables import read_table, read_tables


def _get_error_page_lines(file_lines: DataFrame, file_statuses: DataFrame) -> DataFrame:
    html_files = file_statuses.filter(col("status") == "html").select("file_name")
    return join_lookup(
        file_lines, html_files, "file_name", "left_semi", spread_by="line_no"
    )


def meter_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the meter files into the typed table ``meter_readings`` and write invalid lines to ``rejected_lines``."""
    store = Store(spark, out_dir)
    lines = meter_files.stage_meter_lines(read_table(spark, data_dir, "file_lines"))
    accepted, rejected = store.write_all(
        {
            "meter_readings": meter_files.accepted(lines),
            "rejected_lines": meter_files.rejected(lines),
        }
    )
    store.report(
        "meter_file_ingest", accepted=accepted.count(), rejected=rejected.count()
    )
    return accepted


def rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine meter file lines with too many fields or a missing or malformed timestamp."""
    lines = meter_files.parse_meter_lines(read_table(spark, data_dir, "file_lines"))
    return Store(spark, out_dir).write("rejected_lines", meter_files.rejected(lines))


def landing_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find downloaded files that are empty, truncated, missing from the manifest or HTML error pages.

    Writes ``files_to_refetch`` and quarantines the contents of the error pages.
    """
    store = Store(spark, out_dir)
    file_lines, landed_files = read_tables(
        spark, data_dir, "file_lines", "landed_files"
    )
    audit = store.write(
        "landing_audit", archive.audit_download(file_lines, landed_files)
    )
    failed_downloads = audit.filter(
        col("status").isin("empty", "html", "size_mismatch")
    )
    store.write_all(
        {
            "files_to_refetch": failed_downloads,
            "error_pages": _get_error_page_lines(file_lines, audit),
        }
    )
    return audit


def node_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each meter file: record count, minimum, maximum and mean energy, and date range."""
    return archive.profile_files(read_table(spark, data_dir, "file_lines"))


def file_node_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter files with records whose node does not match the node in the file name."""
    return archive.find_node_name_mismatches(read_table(spark, data_dir, "file_lines"))


def single_format_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data lost by parsers that accept only each file's first timestamp format, for reconciliation."""
    return archive.compute_single_format_loss(read_table(spark, data_dir, "file_lines"))


def topology_file_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows in each topology file and quarantine error pages. The check passes if all files are tabular."""
    store = Store(spark, out_dir)
    file_lines, landed_files = read_tables(
        spark, data_dir, "file_lines", "landed_files"
    )
    file_statuses = store.write(
        "topology_files", topology_files.check_topology_files(file_lines, landed_files)
    )
    store.write(
        "topology_error_pages", _get_error_page_lines(file_lines, file_statuses)
    )
    status_counts = dict(file_statuses.groupBy("status").count().collect())
    store.report(
        "topology_file_check", success=set(status_counts) <= {"ok"}, **status_counts
    )
    return file_statuses


def topology_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the bus and branch exports into typed tables, quarantine invalid lines, and return the branches."""
    file_lines = read_table(spark, data_dir, "file_lines")
    buses, bus_rejects = topology_files.parse_exports(file_lines, "buses")
    branches, branch_rejects = topology_files.parse_exports(file_lines, "branches")
    stored_branches, _, _ = Store(spark, out_dir).write_all(
        {
            "exported_branches": branches,
            "exported_buses": buses,
            "rejected_topology_lines": bus_rejects.union(branch_rejects),
        }
    )
    return stored_branches.select(
        "file_name", "line_no", "f_bus", "t_bus", "br_r", "br_x", "rate_a", "br_status"
    )
