"""Scan the meter file archive for anomalies and convert the report to and from its nested storage schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bround,
    col,
    collect_list,
    count_if,
    isnotnull,
    min_by,
    posexplode_outer,
    struct,
)

from meterloom.functions.clock import day_of, format_minute
from meterloom.functions.numbers import zero_if_null
from meterloom.operators.joins import join_lookup, union_tables
from meterloom.operators.lineage import checkpoint
from meterloom.operators.ordering import top_n_per_group
from meterloom.plans.checks import FINDING_COUNTS, finding_count, run_checks
from meterloom.sources.meter_files import filter_meter_files, parse_meter_lines

MAX_LISTED_SPIKE_TIMES = 5
STATUSES = ("OK", "ANOMALY", "ERROR")

REPORT_SCHEMA = (
    "node string, status string, records bigint, missing_hours bigint, negatives bigint, spikes bigint, "
    "max_spike_kwh double, spike_times array<string>, zero_runs bigint, error string"
)
NESTED_REPORT_SCHEMA = (
    "node string, status string, records bigint, error string, "
    "findings array<struct<type: string, count: bigint, max_kwh: double, timestamps: array<string>>>"
)

# Report metric columns, which are null for files with an error.
_FIGURES = (
    "records",
    "missing_hours",
    "negatives",
    "spikes",
    "max_spike_kwh",
    "spike_times",
    "zero_runs",
)


@dataclass(frozen=True)
class ScanResult:
    """Scan output: the report (one row per meter file) and the negative readings."""

    report: DataFrame
    negatives: DataFrame


def _lines_to_series(lines: DataFrame, first_format_only: bool = False) -> DataFrame:
    lines = lines.filter(isnotnull("ts"))
    if first_format_only:
        first_formats = checkpoint(
            lines.groupBy("file_node").agg(
                min_by("time_form", "line_no").alias("time_form")
            )
        )
        lines = join_lookup(
            lines,
            first_formats,
            first_formats.columns,
            "left_semi",
            spread_by="line_no",
        )
    return lines.selectExpr("file_node AS node", "line_no", "ts", "kwh")


def build_file_series(file_lines: DataFrame) -> DataFrame:
    """Parse all meter files into a time series. The node comes from the file name, not the line contents."""
    return _lines_to_series(parse_meter_lines(file_lines))


def _files(lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return the ``node`` of each meter file in either input, and its first line with too many fields, if any."""
    wide_lines = lines.selectExpr(
        "file_node", "if(too_wide, line_no, NULL) AS wide_line"
    )
    files = union_tables(wide_lines, filter_meter_files(landed_files))
    return files.groupBy(col("file_node").alias("node")).agg(
        F.min("wide_line").alias("wide_line")
    )


def _get_first_spike_times(spikes: DataFrame) -> DataFrame:
    sorted_times = array_sort(
        collect_list(struct("position", format_minute("ts").alias("label")))
    )
    first_spikes = top_n_per_group(
        spikes, ["node"], ["line_no"], MAX_LISTED_SPIKE_TIMES
    )
    return first_spikes.groupBy("node").agg(sorted_times["label"].alias("spike_times"))


def scan_meter_files(
    lines: DataFrame, landed_files: DataFrame, first_format_only: bool = False
) -> ScanResult:
    """Run the four checks on every meter file. ``lines`` is the output of ``stage_meter_lines``.

    A file gets status ERROR if it has no readings or any line has too many fields.
    With ``first_format_only``, only lines that use their file's first timestamp format are checked.
    """
    checks = run_checks(_lines_to_series(lines, first_format_only), "line_no")
    error_sql = """
        CASE WHEN wide_line IS NOT NULL THEN concat('line ', wide_line, ' has too many fields')
             WHEN records IS NULL THEN 'no line with a readable time' END
    """
    report = (
        _files(lines, landed_files)
        .join(checks.nodes, "node", "left")
        .join(_get_first_spike_times(checks.spikes), "node", "left")
        .withColumns(
            {"error": F.expr(error_sql), "max_spike_kwh": bround("max_spike_kwh", 3)}
        )
        .selectExpr(
            "node",
            "if(error IS NULL, status, 'ERROR') AS status",
            *(f"if(error IS NULL, {name}, NULL) AS {name}" for name in _FIGURES),
            "error",
        )
    )
    return ScanResult(report, checks.negatives)


def nest_report(report: DataFrame) -> DataFrame:
    """Nest each node's non-zero finding counts into a ``findings`` array of structs."""

    def build_finding_sql(finding_type: str, count_column: str) -> str:
        max_kwh, timestamps = (
            ("max_spike_kwh", "spike_times")
            if finding_type == "spikes"
            else ("NULL", "NULL")
        )
        return f"struct('{finding_type}' AS type, {count_column} AS count, {max_kwh} AS max_kwh, {timestamps} AS timestamps)"

    structs_sql = ", ".join(
        build_finding_sql(finding_type, count_column)
        for finding_type, count_column in FINDING_COUNTS.items()
    )
    findings_sql = (
        f"filter(array({structs_sql}), finding -> finding.count > 0) AS findings"
    )
    return report.selectExpr("node", "status", "records", "error", findings_sql)


def flatten_report(nested: DataFrame) -> DataFrame:
    """Flatten the ``findings`` array into report columns. This is the inverse of ``nest_report``."""

    def build_lookup_sql(finding_type: str) -> str:
        return f"get(filter(findings, finding -> finding.type = '{finding_type}'), 0)"

    metric_exprs = {
        count_column: f"if(status = 'ERROR', NULL, coalesce({build_lookup_sql(finding_type)}.count, 0))"
        for finding_type, count_column in FINDING_COUNTS.items()
    }
    metric_exprs |= {
        "max_spike_kwh": f"{build_lookup_sql('spikes')}.max_kwh",
        "spike_times": f"{build_lookup_sql('spikes')}.timestamps",
    }
    flat = nested.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
    )
    return flat.select("node", "status", *_FIGURES, "error")


def explode_findings(nested: DataFrame) -> DataFrame:
    """Explode the report to one row per node and finding. Nodes without findings keep one row, at position 0."""
    findings = nested.select(
        "node", "status", posexplode_outer("findings").alias("index", "finding")
    )
    return findings.select(
        "node",
        zero_if_null(col("index") + 1).alias("position"),
        "status",
        col("finding.type").alias("finding_type"),
        col("finding.count").alias("amount"),
        "finding.max_kwh",
    )


def negative_positions(negatives: DataFrame, report: DataFrame) -> DataFrame:
    """Return the line of each negative reading in the report, as rows because the count per file is unbounded."""
    nodes_with_negatives = report.filter(col("negatives") > 0).select("node")
    return join_lookup(
        negatives, nodes_with_negatives, "node", "left_semi", spread_by="line_no"
    )


def summarize_runs_by_landing_date(stored_report: DataFrame) -> DataFrame:
    """Count files and findings per ``landed_at`` date, with running totals of nodes by status."""
    status_counts = {
        f"{status.lower()}_nodes": count_if(col("status") == status)
        for status in STATUSES
    }
    runs = stored_report.groupBy(day_of("landed_at").alias("run_date")).agg(
        F.count("*").alias("files_scanned"),
        F.sum(finding_count()).alias("new_findings"),
        *(count.alias(name) for name, count in status_counts.items()),
    )
    return runs.withColumns(
        {name: F.sum(name).over(Window.orderBy("run_date")) for name in status_counts}
    )
