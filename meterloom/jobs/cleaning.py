"""Jobs that clean the live feed into time series for analysis, billing and regulatory reporting."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from meterloom.operators.clipping import iterative_sigma_clip
from meterloom.operators.interpolation import fill_hourly_gaps, interpolate_marked
from meterloom.operators.joins import size_in_bytes
from meterloom.operators.lineage import checkpoint, stage
from meterloom.operators.spikes import is_spike, with_bands_preserving_partitioning
from meterloom.plans import adjustments, gaps, submission, validation
from meterloom.rules import SHORT_GAP_HOURS, SPIKE_SIGMAS
from meterloom.session import run_concurrently, with_settings
from meterloom.sources.feed import (
    current_readings,
    get_latest_non_null_readings,
    get_latest_readings,
    node_loads,
)
from meterloom.sources.store import Store
from meterloom.sources.tables import read_table, read_tables

# Target input size per submission task. Kept small because readings are much larger in memory than on disk.
_BYTES_PER_TASK = 8 << 20

# Maximum concurrent month-partition writers per task. Beyond this, the task falls back to sorting by month.
_OPEN_MONTHS = 120


def node_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample readings to one row per node and day, preserving extremes for charting long series."""
    return validation.build_daily_series(read_table(spark, data_dir, "readings"))


def spike_interpolation(
    spark: SparkSession, data_dir: str, sigmas: float = SPIKE_SIGMAS
) -> DataFrame:
    """Replace spikes in the current readings using time-based interpolation."""
    readings = current_readings(read_table(spark, data_dir, "readings"))
    flagged = with_bands_preserving_partitioning(readings).withColumn(
        "replaced", is_spike(sigmas)
    )
    return interpolate_marked(flagged, "replaced").select(
        "node", "ts", "kwh", "clean_kwh", "replaced"
    )


def gap_imputation(
    spark: SparkSession, data_dir: str, max_gap_hours: int = SHORT_GAP_HOURS
) -> DataFrame:
    """Build a regular hourly series per node, interpolating short gaps and flagging long ones."""
    return fill_hourly_gaps(
        node_loads(
            get_latest_non_null_readings(read_table(spark, data_dir, "readings"))
        ),
        max_gap_hours,
    )


def iterative_spike_clipping(
    spark: SparkSession, data_dir: str, max_passes: int = 10
) -> DataFrame:
    """Apply iterative sigma clipping to catch spikes masked by larger ones, and return clipped statistics per node."""
    non_null_readings = get_latest_readings(
        read_table(spark, data_dir, "readings")
    ).filter("kwh IS NOT NULL")
    return iterative_sigma_clip(non_null_readings, max_passes)


def totals_excluding_gappy_nodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_complete_pct: float = 95.0,
) -> DataFrame:
    """Compute hourly grid totals excluding low-completeness nodes, which are written to ``excluded_nodes``."""
    readings = read_table(spark, data_dir, "readings")
    excluded = Store(spark, out_dir).write(
        "excluded_nodes", gaps.find_incomplete_nodes(readings, min_complete_pct)
    )
    return gaps.compute_hourly_totals_excluding(readings, excluded)


def billing_month_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly billable energy per node and quarantine suspect readings in ``billing_review``."""
    readings = read_table(spark, data_dir, "readings")
    billing_items = checkpoint(validation.build_billing_items(readings))
    totals, _ = Store(spark, out_dir).write_all(
        {
            "billing_month_totals": validation.compute_monthly_billing(
                billing_items, readings
            ),
            "billing_review": billing_items.filter(isnotnull("hold_reason")).drop(
                "day"
            ),
        }
    )
    return totals


def billing_adjustments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute billing totals as of each month-end close and the invoice adjustments caused by late-arriving data.

    ``billed_totals`` contains the billed amounts. ``billing_adjustments`` contains one row per affected invoice
    with the cumulative adjustment. Reruns overwrite it rather than append.
    """
    closed_months = stage(
        adjustments.compute_closed_month_adjustments(
            read_table(spark, data_dir, "readings")
        )
    )
    Store(spark, out_dir).write_all(
        {
            "billed_totals": closed_months.select("node", "year_month", "billed_kwh"),
            "billing_adjustments": closed_months.filter("action <> 'none'").drop(
                "billed_kwh"
            ),
        }
    )
    return closed_months


def regulatory_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Export all readings and missing hours with quality flags, partitioned by month, and verify the output.

    Overwrites the partitions present in the feed, or only ``month`` (yyyy-MM) if given, and preserves all others.
    Rows are counted and checksummed during the write. Row counts from the written files are stored alongside
    the export, and the job fails if they do not reconcile with those control totals.
    """
    store = Store(spark, out_dir)
    series = validation.build_flagged_series(read_table(spark, data_dir, "readings"))
    if month is not None:
        series = series.filter(col("year_month") == month)
    metrics = Observation()
    observed = (
        series.withColumn("rows", lit(1))
        .observe(metrics, *validation.control_total_aggregates())
        .drop("rows")
    )
    # The partitioned write requires this sort anyway. It ensures that all rows are counted before any are written.
    store.write_partitions(
        "regulatory_export", observed.sortWithinPartitions("year_month"), "year_month"
    )
    export = store.read("regulatory_export", series.schema).select(*series.columns)
    export = export.filter(col("year_month").isin(metrics.get["months"].split()))
    flag_counts = checkpoint(validation.count_flags(export))
    store.write_partitions("regulatory_export_counts", flag_counts, "year_month")
    written_totals = (
        flag_counts.agg(*validation.control_total_aggregates()).first().asDict()
    )
    store.report(
        "regulatory_export",
        success=written_totals == metrics.get,
        rows=written_totals["rows"],
    )
    if written_totals != metrics.get:
        raise RuntimeError(
            f"The export does not match its row counts: {written_totals} instead of {metrics.get}"
        )
    return export


def _create_submission_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Create a session that scales the partition count with input size, keeping tasks small to avoid spills."""
    num_partitions = (
        size_in_bytes(read_table(spark, data_dir, "readings")) // _BYTES_PER_TASK
    )
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_BYTES_PER_TASK),
        # Scan tasks sort their rows only once, so they can handle larger partitions.
        "spark.sql.files.maxPartitionBytes": str(4 * _BYTES_PER_TASK),
        "spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_MONTHS),
    }
    return with_settings(spark, settings)


def regulator_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the regulatory submission, with one validated, annotated value per metering point and UTC hour.

    The output is semicolon-delimited CSV with decimal commas, partitioned by month, plus control totals
    and a list of nodes that could not be reported. Returns the same series as a typed DataFrame.
    """
    session = _create_submission_session(spark, data_dir)
    store = Store(session, out_dir)
    readings, node_registry, buses = read_tables(
        session, data_dir, "readings", "node_registry", "buses"
    )
    metering_points = stage(submission.metering_points(node_registry, buses))
    series = store.write(
        "submission/series",
        submission.build_settlement_series(readings, metering_points),
    )
    withheld_nodes = submission.withheld_nodes(readings, node_registry, buses)
    run_concurrently(
        session,
        lambda: store.write(
            "submission/records",
            submission.format_delivery_records(series),
            "csv",
            "year_month",
            sep=";",
        ),
        lambda: store.write(
            "submission/control_totals",
            submission.control_totals(series),
            "csv",
            sep=";",
        ),
        lambda: store.write(
            "submission/withheld_nodes", withheld_nodes, "csv", sep=";"
        ),
    )
    return Store(spark, store.root.path).read("submission/series", series.schema)
