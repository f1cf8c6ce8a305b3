"""K-means clustering of node load shapes into a few typical daily patterns."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_sort,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from meterloom.functions.hour_sets import HOURS_OF_DAY
from meterloom.operators.lineage import checkpoint
from meterloom.operators.medians import compute_exact_medians
from meterloom.session import run_concurrently
from meterloom.sources.feed import get_valid_readings

# k-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def compute_daily_shapes(readings: DataFrame) -> DataFrame:
    """Compute ``shape``, 24 median loads normalised to sum to 1, for nodes with positive load in every hour of day."""
    consumption = (
        get_valid_readings(readings)
        .filter(col("kwh") > 0)
        .select("node", F.hour("ts").alias("hour"), "kwh")
    )
    return (
        compute_exact_medians(consumption, ["node", "hour"], "kwh")
        .groupBy("node")
        .agg(
            array_sort(collect_list(struct("hour", "median"))).alias("hours"),
            F.sum("median").alias("day"),
        )
        .filter(size("hours") == len(HOURS_OF_DAY))
        .select(
            "node",
            transform("hours", lambda hour: hour["median"] / col("day")).alias("shape"),
        )
    )


def assign_clusters(shapes: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each shape a ``cluster`` id from 0 to ``num_clusters - 1``."""
    points = checkpoint(shapes.withColumn("features", array_to_vector("shape")))
    if points.isEmpty():
        return points.select(*shapes.columns, lit(0).alias("cluster"))
    # The block solver fails when there are fewer distinct shapes than clusters.
    estimators = [
        KMeans(k=num_clusters, seed=seed, solver="row", predictionCol="cluster")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's node count and centroid (``mean_shape``)."""
    centroid = array(*(avg(col("shape")[hour]) for hour in HOURS_OF_DAY))
    return clustered.groupBy("cluster").agg(
        count("*").alias("nodes"), centroid.alias("mean_shape")
    )


def describe_cluster_members(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each node's cluster, largest hourly share and Euclidean distance from the cluster centroid."""
    squared_diffs = zip_with(
        "shape", "mean_shape", lambda value, mean: (value - mean) * (value - mean)
    )
    # The centroids are safe to broadcast, as there is only one row per cluster.
    return clustered.join(broadcast(centroids), "cluster").select(
        "node",
        "cluster",
        array_max("shape").alias("peak_share"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
