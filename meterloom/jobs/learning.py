"""Machine learning jobs on the meter feed: forecasting, load shape clustering and fault cause classification."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterloom.models import fault_causes, load_forecast, load_shapes, peak_hours
from meterloom.sources.store import Store
from meterloom.sources.tables import read_table, read_tables


def node_load_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date | str = "2024-04-08",
) -> DataFrame:
    """Forecast each node's hourly load for the week from ``first_day``, and report the error where actuals exist."""
    store = Store(spark, out_dir)
    tables = read_tables(spark, data_dir, "readings", "buses", "weather_history")
    forecasts = store.write(
        "node_load_forecast", load_forecast.forecast_node_loads(*tables, first_day)
    )
    store.report(
        "node_load_forecast",
        **load_forecast.compute_forecast_errors(forecasts).first().asDict()
    )
    return forecasts


def area_peak_hour_forecast(
    spark: SparkSession, data_dir: str, first_day: date | str = "2024-04-08"
) -> DataFrame:
    """Predict each area's daily peak demand hour for the week from ``first_day``."""
    return peak_hours.forecast_peak_hours(
        *read_tables(spark, data_dir, "readings", "buses"), first_day
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster nodes by daily load shape, and write the centroids to ``cluster_shapes``."""
    shapes = load_shapes.compute_daily_shapes(read_table(spark, data_dir, "readings"))
    clustered = load_shapes.assign_clusters(shapes, clusters)
    centroids = Store(spark, out_dir).write(
        "cluster_shapes", load_shapes.compute_centroids(clustered)
    )
    return load_shapes.describe_cluster_members(clustered, centroids)


def fault_cause_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date | str = "2024-04-01",
) -> DataFrame:
    """Predict the cause of unlabelled and holdout fault tickets, and report accuracy on the labelled holdout set."""
    store = Store(spark, out_dir)
    tickets = fault_causes.build_ticket_features(
        *read_tables(spark, data_dir, "fault_tickets", "readings", "buses")
    )
    predictions = store.write(
        "predicted_fault_causes", fault_causes.classify_tickets(tickets, train_before)
    )
    store.report(
        "fault_cause_classifier",
        **fault_causes.compute_holdout_accuracy(predictions).first().asDict()
    )
    return predictions
