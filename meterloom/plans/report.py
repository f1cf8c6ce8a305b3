"""Views of the anomaly report: severities, summaries, rankings and the underlying time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    rint,
    struct,
    when,
)

from meterloom.functions.numbers import zero_if_null, percent, total
from meterloom.operators.joins import join_lookup
from meterloom.operators.lineage import stage
from meterloom.operators.ordering import with_global_row_number
from meterloom.operators.spikes import is_spike, compute_node_bands, with_bands
from meterloom.plans.checks import FINDING_COUNTS, finding_count
from meterloom.plans.scan import build_file_series
from meterloom.rules import SPIKE_SIGMAS
from meterloom.sources.meter_files import SUFFIX

# Severity thresholds: counts above the first are orange, counts above the second are red.
MISSING_HOURS_THRESHOLDS = (20, 100)
SPIKE_THRESHOLDS = (0, 5)

_LAST_HISTOGRAM_BIN = 3


def _count_nodes_with_status(status: str) -> Column:
    return count_if(col("status") == status)


def _severity_colour(
    count_column: str, orange_above: int, red_above: float = float("inf")
) -> Column:
    return (
        when(col(count_column) > red_above, "red")
        .when(col(count_column) > orange_above, "orange")
        .otherwise("green")
    )


def _aggregate_to_fixed_rows(
    report: DataFrame, rows: list[dict[str, Column]]
) -> DataFrame:
    """Aggregate a report into a fixed set of rows, emitting each even if no input rows match it."""
    structs = [
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return report.agg(array(*structs).alias("rows")).select(inline("rows"))


def build_node_table(report: DataFrame) -> DataFrame:
    """Number all nodes in name order and add severity colours for missing hours, spikes and zero runs."""
    count_columns = ("missing_hours", "spikes", "zero_runs")
    nodes = report.select(
        "node", "records", *(zero_if_null(name).alias(name) for name in count_columns)
    )
    return with_global_row_number(nodes, "node").select(
        "node",
        "position",
        "records",
        *count_columns,
        _severity_colour("missing_hours", *MISSING_HOURS_THRESHOLDS).alias(
            "missing_class"
        ),
        _severity_colour("spikes", *SPIKE_THRESHOLDS).alias("spike_class"),
        _severity_colour("zero_runs", 0).alias("zero_class"),
    )


def compute_summary_counts(report: DataFrame) -> DataFrame:
    """Return one row of node counts: total, anomalous, with spikes and with missing hours."""
    return report.agg(
        count("*").alias("nodes"),
        _count_nodes_with_status("ANOMALY").alias("anomaly_nodes"),
        count_if(col("spikes") > 0).alias("nodes_with_spikes"),
        count_if(col("missing_hours") > 0).alias("nodes_with_missing_data"),
    )


def type_counts(report: DataFrame) -> DataFrame:
    """Count the nodes affected by each of the four finding types."""
    rows = [
        {"finding_type": lit(finding_type), "nodes": count_if(col(count_column) > 0)}
        for finding_type, count_column in FINDING_COUNTS.items()
    ]
    return _aggregate_to_fixed_rows(report, rows)


def type_histogram(report: DataFrame) -> DataFrame:
    """Count the nodes with 0, 1, 2 and 3+ distinct finding types."""
    binned = report.select(
        least(finding_count(), lit(_LAST_HISTOGRAM_BIN)).alias("kinds")
    )
    rows = [
        {"type_count": lit(num_types), "nodes": count_if(col("kinds") == num_types)}
        for num_types in range(_LAST_HISTOGRAM_BIN + 1)
    ]
    return _aggregate_to_fixed_rows(binned, rows)


def status_split(report: DataFrame) -> DataFrame:
    """Return the OK and ANOMALY node counts, each with its percentage of the successfully checked nodes."""
    checked_count = _count_nodes_with_status("OK") + _count_nodes_with_status("ANOMALY")
    rows = [
        {
            "status": lit(status),
            "nodes": _count_nodes_with_status(status),
            "share_pct": percent(_count_nodes_with_status(status), checked_count),
        }
        for status in ("OK", "ANOMALY")
    ]
    return _aggregate_to_fixed_rows(report, rows)


def summarize_findings(report: DataFrame) -> DataFrame:
    """Return a one-row summary of node statuses, total findings, the range of missing hours and the largest spike."""
    ok_count = _count_nodes_with_status("OK")
    anomaly_count = _count_nodes_with_status("ANOMALY")
    gap_hours = when(col("missing_hours") > 0, col("missing_hours"))
    spike_sort_key = when(
        col("max_spike_kwh").isNotNull(), struct(-col("max_spike_kwh"), "node")
    )
    return report.agg(
        ok_count.alias("ok_nodes"),
        anomaly_count.alias("anomaly_nodes"),
        _count_nodes_with_status("ERROR").alias("error_nodes"),
        percent(anomaly_count, ok_count + anomaly_count).alias("anomaly_pct"),
        total(finding_count()).alias("findings"),
        F.min(gap_hours).alias("min_missing_hours"),
        F.max(gap_hours).alias("max_missing_hours"),
        F.max("max_spike_kwh").alias("worst_spike_kwh"),
        F.min(spike_sort_key)["node"].alias("worst_spike_node"),
    )


def rank_by_missing_hours(report: DataFrame) -> DataFrame:
    """Rank nodes by missing hours, descending, breaking ties by name."""
    nodes = report.select("node", zero_if_null("missing_hours").alias("missing_hours"))
    return with_global_row_number(nodes, desc("missing_hours"), "node").select(
        "node",
        "position",
        "missing_hours",
        rint(col("missing_hours") / 24).cast("long").alias("missing_days"),
    )


def _band_limits() -> list[Column]:
    half_width = SPIKE_SIGMAS * col("node_std")
    return [
        (col("node_mean") - half_width).alias("lower_kwh"),
        (col("node_mean") + half_width).alias("upper_kwh"),
    ]


def worst_spike_series(
    report: DataFrame, file_lines: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the full series of the ``top_n`` nodes by largest spike, with control limits and spike flags.

    The few selected file names are collected into a filter so the scan skips all other files.
    """
    file_name = concat("node", lit(SUFFIX))
    top_nodes = (
        report.filter(col("max_spike_kwh").isNotNull())
        .orderBy(desc("max_spike_kwh"), file_name)
        .limit(top_n)
    )
    top_files = [name for (name,) in top_nodes.select(file_name).collect()]
    return with_bands(
        build_file_series(file_lines.filter(col("file_name").isin(top_files)))
    ).select(
        "node",
        "line_no",
        array_position(lit(top_files).cast("array<string>"), file_name)
        .cast("int")
        .alias("node_rank"),
        "ts",
        "kwh",
        *_band_limits(),
        is_spike().alias("is_spike"),
    )


def build_drill_down(report: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Return a scanned file's readings in timestamp order, with spike flags and the file's status."""
    series = build_file_series(file_lines)
    node_lookup = stage(
        compute_node_bands(series).join(report.select("node", "status"), "node")
    )
    flagged = join_lookup(series, node_lookup, "node", spread_by="line_no").select(
        "line_no", "ts", "kwh", is_spike().alias("is_spike"), "status"
    )
    return with_global_row_number(flagged, "ts", "line_no").select(
        "line_no", "position", "ts", "kwh", "is_spike", "status"
    )
