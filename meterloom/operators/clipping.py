"""Iterative sigma clipping, to detect spikes that are masked by larger spikes.

Each pass is one pre-aggregated shuffle over the nodes that still have a spike. It computes the count, range,
mean and standard deviation of their remaining values. A node's values are never gathered into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from meterloom.operators.joins import join_lookup, union_tables
from meterloom.operators.lineage import stage
from meterloom.operators.spikes import band_aggregates, is_spike
from meterloom.rules import SPIKE_SIGMAS, InvalidParameterError


def _compute_pass_stats(readings: DataFrame, pass_number: int) -> DataFrame:
    stats = readings.groupBy("node").agg(
        count("*").alias("kept"),
        F.min("kwh").alias("low"),
        F.max("kwh").alias("high"),
        *band_aggregates()
    )
    return stage(stats.withColumn("passes", lit(pass_number)))


def iterative_sigma_clip(
    readings: DataFrame, max_passes: int = 10, sigmas: float = SPIKE_SIGMAS
) -> DataFrame:
    """Drop each node's spikes repeatedly until convergence or ``max_passes``, and return per-node statistics."""
    if sigmas < 1:
        raise InvalidParameterError(
            "A band narrower than one standard deviation could drop all of a node's values."
        )
    readings = stage(readings.select("node", "kwh"))
    pass_stats = [_compute_pass_stats(readings, 0)]
    while len(pass_stats) <= max_passes:
        unconverged = pass_stats[-1].filter(
            is_spike(sigmas, "low") | is_spike(sigmas, "high")
        )
        if unconverged.isEmpty():
            break
        # A node's remaining values always form one interval, so its latest statistics are the only state needed.
        is_inlier = col("kwh").between(col("low"), col("high")) & ~is_spike(sigmas)
        inliers = join_lookup(
            readings, unconverged, "node", spread_by="kwh", key_rows="kept"
        ).filter(is_inlier)
        pass_stats.append(
            _compute_pass_stats(inliers.select("node", "kwh"), len(pass_stats))
        )
    count_after_first_pass = F.min(when(col("passes") <= 1, col("kept")))
    last_std = coalesce(max_by("node_std", "passes"), lit(0.0))
    per_node = union_tables(*pass_stats).groupBy("node")
    return per_node.agg(
        F.max("passes").alias("rounds"),
        (F.max("kept") - count_after_first_pass).alias("first_round_dropped"),
        (F.max("kept") - F.min("kept")).alias("dropped"),
        F.min("kept").alias("kept"),
        max_by("node_mean", "passes").alias("clean_mean"),
        when(F.min("kept") > 1, last_std).alias("clean_std"),
    )
