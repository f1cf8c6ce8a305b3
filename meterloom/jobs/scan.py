"""Archive anomaly scan and the reporting jobs built on it.

The reporting jobs reuse the anomaly report in ``out_dir`` if it exists, and scan the archive otherwise.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterloom.functions.clock import is_in_date_range
from meterloom.operators.joins import join_lookup
from meterloom.operators.lineage import checkpoint, stage
from meterloom.plans import report as views
from meterloom.plans import scan
from meterloom.session import run_concurrently
from meterloom.sources.meter_files import SUFFIX, filter_meter_files, stage_meter_lines
from meterloom.sources.standing import DEFAULT_NUM_SHARDS, create_sharded_table
from meterloom.sources.store import Store
from meterloom.sources.tables import read_table, read_tables

_REPORT = "anomaly_report/nodes"
_NEGATIVE_POSITIONS = "anomaly_report/negative_positions"


def _run_scan(
    spark: SparkSession, data_dir: str, first_form_only: bool = False
) -> scan.ScanResult:
    file_lines, landed_files = read_tables(
        spark, data_dir, "file_lines", "landed_files"
    )
    return scan.scan_meter_files(
        stage_meter_lines(file_lines), landed_files, first_form_only
    )


def has_report(store: Store) -> bool:
    """Return whether the output store contains an anomaly report."""
    return store.has(_REPORT)


def write_report(store: Store, result: scan.ScanResult) -> DataFrame:
    """Write the scan result and its summary, and return the stored report in flattened form."""
    report = scan.flatten_report(
        store.write(_REPORT, scan.nest_report(result.report), "json")
    )
    summary, _ = run_concurrently(
        store.spark,
        views.summarize_findings(report).first,
        lambda: store.write(
            _NEGATIVE_POSITIONS,
            scan.negative_positions(result.negatives, report),
            "json",
        ),
    )
    store.report("anomaly_scan", **summary.asDict())
    return report


def get_or_create_report(store: Store, data_dir: str) -> DataFrame:
    """Return the stored nested anomaly report, running the scan first if the report does not exist."""
    if not has_report(store):
        write_report(store, _run_scan(store.spark, data_dir))
    return store.read(_REPORT, scan.NESTED_REPORT_SCHEMA, "json")


def _get_flat_report(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    if out_dir is None:
        return _run_scan(spark, data_dir).report
    return scan.flatten_report(get_or_create_report(Store(spark, out_dir), data_dir))


def anomaly_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check every meter file for missing hours, negatives, spikes and zero runs, and write the JSON report.

    The report has one nested entry per node, plus a separate dataset with the position of every negative value.
    A malformed or empty file gets an ERROR entry and does not fail the run.
    """
    return write_report(Store(spark, out_dir), _run_scan(spark, data_dir))


def single_format_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the anomaly report, accepting only the first timestamp format found in each file.

    This reproduces the results of parsers that infer a single format per file.
    """
    return _run_scan(spark, data_dir, first_form_only=True).report


def incremental_anomaly_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | str | None = None,
    shards: int = DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Scan unprocessed meter files that landed up to ``run_date`` and upsert the results into ``standing_report``.

    Missed dates are backfilled in the same pass; without ``run_date``, all dates are included. A file counts as
    processed once its row is in ``standing_report``, so an interrupted run is safe to restart. Returns the
    run history, with one row per landing date.
    """
    store = Store(spark, out_dir)
    file_lines, landed_files = read_tables(
        spark, data_dir, "file_lines", "landed_files"
    )
    schema = f"{scan.REPORT_SCHEMA}, landed_at timestamp_ntz"
    report_table = create_sharded_table(
        store, "standing_report", schema, "node", shards
    )

    files_in_range = landed_files.filter(is_in_date_range("landed_at", None, run_date))
    candidates = filter_meter_files(files_in_range).select(
        "file_name", col("file_node").alias("node"), "landed_at"
    )
    pending = stage(
        candidates.join(report_table.read(), ["node", "landed_at"], "left_anti")
    )
    if not pending.isEmpty():
        lines = join_lookup(
            file_lines,
            pending.select("file_name"),
            "file_name",
            "left_semi",
            spread_by="line_no",
        )
        report_table.upsert(
            scan.scan_meter_files(stage_meter_lines(lines), pending).report.join(
                pending, "node"
            ),
            ["node"],
        )
    return store.write(
        "finished_scan_runs", scan.summarize_runs_by_landing_date(report_table.read())
    )


def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the stored anomaly report as a node table with severity colours, plus summary tables."""
    store = Store(spark, out_dir)
    report = stage(scan.flatten_report(get_or_create_report(store, data_dir)))
    file_lines = read_table(spark, data_dir, "file_lines")
    nodes, *_ = store.write_all(
        {
            "quality_report/nodes": lambda: views.build_node_table(report),
            "quality_report/headline": views.compute_summary_counts(report),
            "quality_report/type_counts": views.type_counts(report),
            "quality_report/type_histogram": views.type_histogram(report),
            "quality_report/status_split": views.status_split(report),
            "quality_report/worst_spike_series": lambda: views.worst_spike_series(
                report, file_lines
            ),
            "quality_report/missing_hours_ranking": lambda: views.rank_by_missing_hours(
                report
            ),
        }
    )
    return nodes


def report_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode the stored anomaly report into one row per finding, for filtering and counting."""
    return scan.explode_findings(get_or_create_report(Store(spark, out_dir), data_dir))


def scan_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize a scan: node health, number of findings, range of missing hours and largest spike."""
    return views.summarize_findings(_get_flat_report(spark, data_dir, out_dir))


def anomaly_type_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the nodes affected by each of the four anomaly types."""
    return views.type_counts(_get_flat_report(spark, data_dir, out_dir))


def anomaly_type_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count nodes by their number of distinct anomaly types."""
    return views.type_histogram(_get_flat_report(spark, data_dir, out_dir))


def node_status_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group successfully scanned nodes into clean and anomalous, with each group's share."""
    return views.status_split(_get_flat_report(spark, data_dir, out_dir))


def missing_hours_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the nodes with gaps by their missing hours."""
    nodes_with_gaps = _get_flat_report(spark, data_dir, out_dir).filter(
        col("missing_hours") > 0
    )
    return views.rank_by_missing_hours(
        checkpoint(nodes_with_gaps.select("node", "missing_hours"))
    )


def top_spike_node_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, nodes: int = 3
) -> DataFrame:
    """Return the full time series of the nodes with the highest spikes, with control limits and spike flags."""
    file_lines = read_table(spark, data_dir, "file_lines")
    return views.worst_spike_series(
        _get_flat_report(spark, data_dir, out_dir), file_lines, nodes
    )


def node_drilldown(
    spark: SparkSession, data_dir: str, node: str = "G1V22N1"
) -> DataFrame:
    """Return one node's scan status and full time series with spike flags. Reads only that node's file."""
    is_node_file = col("file_name") == node + SUFFIX
    lines, files = (
        table.filter(is_node_file)
        for table in read_tables(spark, data_dir, "file_lines", "landed_files")
    )
    return views.build_drill_down(
        scan.scan_meter_files(stage_meter_lines(lines), files).report, lines
    )
