"""Mahalanobis distances from per-group minimum covariance determinant (MCD) estimates, using DataFrame functions only.

The MCD estimate is the mean and covariance of the most concentrated fraction of a group's rows. It is fitted with
concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the rows closest to the current estimate and
refit. Several initializations run in parallel, one from the quartiles and the rest from small seeded subsets. The
one that reaches the smallest determinant is then iterated until convergence.

Each step aggregates moments by group and narrow distance bin, then selects bins in ascending order of distance. This
takes one pre-aggregated shuffle and avoids sorting or collecting a group's rows. Estimates are stored in a DataFrame
with one row per group: the means ``m<i>`` and the covariance's Cholesky factor ``l<i>_<j>``, for features ``x<i>``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    covar_pop,
    explode,
    expr,
    least,
    lit,
    log1p,
    sequence,
    struct,
    xxhash64,
)

from meterloom.operators.joins import join_lookup
from meterloom.operators.lineage import stage
from meterloom.operators.ordering import top_n_per_group

SUPPORT_FRACTION = 0.75

_BINS_PER_LOG_UNIT = 32
_SUBSET_STARTS = 9
_TRIAL_STEPS, _MAX_STEPS = 2, 20
# A group has converged once its log determinant changes by no more than this.
_TOLERANCE = 0.01
_IQR_IN_SIGMAS = 1.349


def chi_square_cdf(x: float, dimensions: int) -> float:
    """Return the probability mass of a multivariate normal within squared Mahalanobis distance ``x``."""
    half_x, shape = x / 2, dimensions / 2
    return sum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in range(500)
    )


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Return the squared Mahalanobis distance that encloses the given probability mass of a multivariate normal."""
    low, high = 0.0, 400.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dimensions) < probability else (low, mid)
        )
    return high


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def _factorize_covariances(
    estimates: DataFrame, std_floors: Sequence[float]
) -> DataFrame:
    """Regularize the covariances ``c<i>_<j>`` and replace them with their Cholesky factor and ``log_det``."""
    indices = _lower_triangle_indices(len(std_floors))
    factor_exprs = []
    for i, j in indices:
        residual = " - ".join(
            [f"c{i}_{j}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))]
        )
        factor_exprs.append(
            f"sqrt({residual} + {std_floors[i] ** 2}D) AS l{i}_{i}"
            if i == j
            else f"({residual}) / l{j}_{j} AS l{i}_{j}"
        )
    log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in range(len(std_floors)))
    return estimates.selectExpr("*", *factor_exprs, f"{log_det} AS log_det").drop(
        *(f"c{i}_{j}" for i, j in indices)
    )


def with_mahalanobis_distance(
    df: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Join the estimates on ``group`` and add the squared ``distance``, which is null for unmatched rows."""
    whitened = [
        f"({' - '.join([f'x{i}', f'm{i}', *(f'l{i}_{j} * z{j}' for j in range(i))])}) / l{i}_{i} AS z{i}"
        for i in range(dimensions)
    ]
    sum_of_squares = " + ".join(f"z{i} * z{i}" for i in range(dimensions))
    joined_df = join_lookup(df, estimates, "group", "left", spread_by="x0")
    return joined_df.selectExpr("*", *whitened, f"{sum_of_squares} AS distance")


def _init_from_quartiles(df: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Compute initial estimates from each feature's median and interquartile range.

    Values are rounded to a tenth of their floor to reduce cardinality, which keeps exact quartiles cheap.
    """
    quartiles = [
        expr(
            f"percentile(rint(x{i} / {floor / 10}D) * {floor / 10}D, array(0.25, 0.5, 0.75)) AS q{i}"
        )
        for i, floor in enumerate(std_floors)
    ]
    covariances = [
        (
            f"pow((q{i}[2] - q{i}[0]) / {_IQR_IN_SIGMAS}D, 2) AS c{i}_{j}"
            if i == j
            else f"0D AS c{i}_{j}"
        )
        for i, j in _lower_triangle_indices(len(std_floors))
    ]
    medians = (f"q{i}[1] AS m{i}" for i in range(len(std_floors)))
    return _factorize_covariances(
        df.groupBy("group").agg(*quartiles).selectExpr("group", *medians, *covariances),
        std_floors,
    )


def _init_from_subsets(df: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Compute initial estimates from minimal subsets (dimensions + 1 rows), which are often free of outliers."""
    feature_cols = [f"x{i}" for i in range(len(std_floors))]
    subsets = top_n_per_group(
        df, ["group"], [xxhash64("group", *feature_cols)], len(std_floors) + 1
    )
    means = (avg(feature).alias(f"m{i}") for i, feature in enumerate(feature_cols))
    covariances = (
        covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}")
        for i, j in _lower_triangle_indices(len(std_floors))
    )
    return _factorize_covariances(
        subsets.groupBy("group").agg(*means, *covariances), std_floors
    )


def _run_concentration_step(
    df: DataFrame,
    estimates: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    """Run one C-step. The bin at the support cutoff gets a partial weight, so no tie-breaking is needed."""
    dimensions = len(std_floors)
    indices = _lower_triangle_indices(len(std_floors))
    moments = {f"m{i}": f"x{i}" for i in range(dimensions)} | {
        f"p{i}_{j}": f"x{i} * x{j}" for i, j in indices
    }
    distance_bin = F.floor(log1p("distance") * _BINS_PER_LOG_UNIT).alias("ring")
    bins = with_mahalanobis_distance(df, estimates, dimensions).groupBy(
        "group", "log_det", distance_bin
    )
    bins = bins.agg(
        count("*").alias("size"),
        *(expr(f"avg({term}) AS {name}") for name, term in moments.items()),
    )
    bins = bins.withColumn(
        "group_rows", F.sum("size").over(Window.partitionBy("group"))
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("group").orderBy("ring")
    ) - col("size")
    bins = bins.withColumn(
        "taken",
        least("size", ceil(support_fraction * col("group_rows")) - preceding_count),
    )
    support = bins.filter("taken > 0").groupBy(
        "group", "group_rows", col("log_det").alias("log_det_before")
    )
    support = support.agg(
        *(expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in moments)
    )
    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    correction = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )
    support = support.selectExpr(
        "*",
        *(f"{correction}D * (p{i}_{j} - m{i} * m{j}) AS c{i}_{j}" for i, j in indices),
    )
    return _factorize_covariances(
        support.drop(*(f"p{i}_{j}" for i, j in indices)), std_floors
    )


def _select_best_initial_estimates(
    df: DataFrame, std_floors: Sequence[float], support_fraction: float
) -> DataFrame:
    """Run a few C-steps for each (group, initialization) pair and keep the lowest-determinant estimate per group."""
    replicated_df = df.withColumn(
        "start", explode(sequence(lit(0), lit(_SUBSET_STARTS)))
    )
    trials = replicated_df.withColumn("group", struct("group", "start"))
    estimates = _init_from_quartiles(trials.filter("start = 0"), std_floors)
    estimates = stage(
        estimates.unionByName(
            _init_from_subsets(trials.filter("start > 0"), std_floors)
        )
    )
    for _ in range(_TRIAL_STEPS):
        estimates = stage(
            _run_concentration_step(trials, estimates, std_floors, support_fraction)
        )
    best_estimates = top_n_per_group(
        estimates, ["group.group"], [F.round("log_det", 6), "group.start"]
    )
    return stage(
        best_estimates.withColumn("group", col("group.group")).drop("position")
    )


def fit_robust_estimates(
    df: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Estimate each ``group``'s mean and covariance from the most concentrated ``support_fraction`` of its rows.

    ``std_floors`` are positive standard deviations whose squares are added to the feature variances. They keep the
    covariance invertible when most rows have identical values. ``group_rows`` is the group's row count.
    """
    df = stage(df)
    estimates = _select_best_initial_estimates(df, std_floors, support_fraction)
    for _ in range(_MAX_STEPS):
        estimates = stage(
            _run_concentration_step(df, estimates, std_floors, support_fraction)
        )
        if estimates.filter(
            F.abs(col("log_det") - col("log_det_before")) > _TOLERANCE
        ).isEmpty():
            break
    return estimates.drop("log_det_before")
