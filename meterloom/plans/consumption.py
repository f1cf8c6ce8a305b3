"""Grid-wide consumption from the archive by timestamp, month and year, compared with national statistics.

``totals`` is the output of ``compute_totals_by_time``, with one row per distinct timestamp.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    min_by,
    rint,
    sequence,
    when,
    year,
)

from meterloom.functions.clock import (
    day_of,
    start_of_day,
    start_of_month,
    whole_hours_between,
    year_month,
)
from meterloom.functions.numbers import (
    zero_if_null,
    peak,
    percent,
    round_half_even,
    total,
)
from meterloom.operators.joins import union_tables
from meterloom.operators.lineage import checkpoint

KWH_PER_MWH = 1_000
KWH_PER_GWH = 1_000_000

# Maps each annual table column to its metric name in the national energy balance.
NATIONAL_METRICS = {
    "export_gwh": "Export",
    "import_gwh": "Import",
    "net_consumption_gwh": "Net consumption",
    "hydro_gwh": "Hydro production",
    "wind_gwh": "Wind production",
}


def date_range() -> list[Column]:
    """Return aggregate expressions for the ``first_date`` and ``last_date`` of ``ts``."""
    return [
        day_of(F.min("ts")).alias("first_date"),
        day_of(F.max("ts")).alias("last_date"),
    ]


def compute_totals_by_time(lines: DataFrame) -> DataFrame:
    """Sum the energy of all reading lines per timestamp, using the data as recorded."""
    return lines.groupBy("ts").agg(
        total("kwh").alias("total_kwh"), year_month("ts").alias("year_month")
    )


def compute_time_and_node_totals(lines: DataFrame) -> DataFrame:
    """Return the rows of ``compute_totals_by_time`` plus per-node totals (with a null ``ts``) in a single pass."""
    grouped = lines.groupingSets([["ts"], ["node"]], "ts", "node").agg(
        total("kwh").alias("total_kwh")
    )
    return grouped.withColumn("year_month", year_month("ts"))


def summarize_peak(time_and_node_totals: DataFrame) -> DataFrame:
    """Return one row with the timestamp and node counts, the date range, and the peak and mean totals."""
    kwh = when(col("ts").isNotNull(), col("total_kwh"))
    return time_and_node_totals.agg(
        count("ts").alias("hourly_rows"),
        count("node").alias("nodes"),
        *date_range(),
        peak(kwh, "ts")["ts"].alias("peak_ts"),
        peak(kwh, "ts")["kwh"].alias("peak_kwh"),
        avg(kwh).alias("mean_kwh"),
    )


def compute_monthly_totals(totals: DataFrame) -> DataFrame:
    """Compute the total energy and distinct timestamp count for each month that has readings."""
    return totals.groupBy("year_month").agg(
        F.sum("total_kwh").alias("total_kwh"), count("*").alias("readings")
    )


def compute_zero_filled_monthly_totals(totals: DataFrame) -> DataFrame:
    """Compute the total energy for every month from first to last, filling months without readings with 0."""
    monthly_totals = checkpoint(
        totals.groupBy(start_of_month("ts").alias("month")).agg(
            F.sum("total_kwh").alias("kwh")
        )
    )
    calendar = monthly_totals.agg(
        sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH")).alias(
            "months"
        )
    )
    return (
        calendar.select(explode("months").alias("month"))
        .join(monthly_totals, "month", "left")
        .select(
            year_month("month").alias("year_month"),
            zero_if_null("kwh").alias("total_kwh"),
            (zero_if_null("kwh") / KWH_PER_MWH).alias("total_mwh"),
        )
    )


def compute_daily_completeness(totals: DataFrame) -> DataFrame:
    """Summarize completeness in one row. A day is missing if it has no row at the series' starting time of day."""
    time_of_day_stats = totals.groupBy(col("ts") - start_of_day(day_of("ts"))).agg(
        count("*").alias("times"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    expected_days = zero_if_null(
        floor(whole_hours_between(F.min("first_ts"), F.max("last_ts")) / 24) + 1
    )
    covered_days = zero_if_null(min_by("times", "first_ts"))
    return time_of_day_stats.agg(
        expected_days.alias("expected_days"),
        (expected_days - covered_days).alias("missing_days"),
        total("times").alias("actual_rows"),
        round_half_even(percent(total("times"), expected_days), 1).alias("rows_pct"),
        round_half_even(percent(covered_days, expected_days), 1).alias("covered_pct"),
    )


def build_annual_table(
    totals: DataFrame, national: DataFrame, metrics: dict[str, str] = NATIONAL_METRICS
) -> DataFrame:
    """Return metered energy per year with one pivoted column per national metric, null where unavailable."""
    annual_totals = totals.groupBy(year(day_of("ts")).alias("year")).agg(
        F.sum("total_kwh").alias("total_kwh"),
        count("*").alias("hourly_readings"),
        round_half_even(F.sum("total_kwh") / KWH_PER_GWH, 4).alias("total_gwh"),
    )
    pivot_aggs = [
        F.max(when(col("metric") == metric, col("gwh"))).alias(name)
        for name, metric in metrics.items()
    ]
    return (
        annual_totals.join(national.groupBy("year").agg(*pivot_aggs), "year", "left")
        if pivot_aggs
        else annual_totals
    )


def get_metric_column_names(national: DataFrame) -> dict[str, str]:
    """Map a unique column name to each national balance metric, sorted by metric name.

    The metrics come from a single header line, so they are safe to collect to the driver.
    """
    column_to_metric: dict[str, str] = {}
    for (metric,) in sorted(national.select("metric").distinct().collect()):
        name = "_".join([*re.findall(r"\w+", metric.lower()), "gwh"])
        has_collision = name in column_to_metric or name == "total_gwh"
        column_to_metric[
            f"{name}_{len(column_to_metric) + 1}" if has_collision else name
        ] = metric
    return column_to_metric


def national_share_pct() -> Column:
    """Return the annual table's metered energy as a percentage of national net consumption."""
    return round_half_even(percent("total_gwh", "net_consumption_gwh"), 4)


def compute_national_share(annual_totals: DataFrame) -> DataFrame:
    """Compare each year's metered energy with national net consumption."""
    return annual_totals.select(
        "year",
        col("total_gwh").alias("node_gwh"),
        col("net_consumption_gwh").alias("national_gwh"),
        national_share_pct().alias("share_pct"),
    )


def build_dashboard_summary(report: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one row with node health from the anomaly report and the series' total energy and date range."""
    anomaly_count = count_if(col("status") == "ANOMALY")
    return union_tables(report.select("status"), totals).agg(
        count("status").alias("nodes"),
        count_if(col("status") == "OK").alias("clean_nodes"),
        anomaly_count.alias("anomaly_nodes"),
        rint(percent(anomaly_count, count("status"))).cast("int").alias("anomaly_pct"),
        round_half_even(total("total_kwh") / KWH_PER_GWH, 2).alias("total_gwh"),
        *date_range(),
    )
