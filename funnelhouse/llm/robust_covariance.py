"""Per-group minimum covariance determinant (MCD) estimation. Uses only DataFrame functions.

The estimate is the mean and covariance of the most concentrated fraction of a group. It is fitted
with concentration steps (Rousseeuw and Van Driessen, 1999): keep the points closest to the current
estimate and refit, which lowers the determinant. The initial estimate is the group's median with
an identity covariance.

Steps never sort a group's points. They aggregate moments into narrow distance buckets (shells) and
accumulate buckets, nearest first, up to the support fraction, partially weighting the last one.
This reduces a group of any size to a few hundred rows before the shuffle.

Each covariance is regularized by adding the identity matrix, which keeps it invertible when a
feature is constant. Scale the features so that a difference of 1 is never significant.
"""

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.llm.runtime import store
from funnelhouse.scratch import Scratch

_SHELLS_PER_DOUBLING = 16
_LOG_DETERMINANT_TOLERANCE = 0.01

# Squared Mahalanobis distance of the array `point` from the estimate in `center` and `whitener`.
SQUARED_DISTANCE = """aggregate(whitener, 0D, (total, weights) -> total + pow(aggregate(
    transform(weights, (weight, j) -> weight * (point[j] - center[j])), 0D, (a, b) -> a + b), 2))"""


def chi_square_cdf(value: float, dof: int) -> float:
    shape, x = dof / 2, value / 2
    term = math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
    total = 0.0
    for n in count(1):
        total += term
        term *= x / (shape + n)
        if n > x and term < 1e-17:
            return total


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _initial_estimates(points: DataFrame, n_features: int) -> DataFrame:
    # An exact median keeps a count per distinct value, so round first to limit cardinality.
    medians = (F.median(F.rint(F.col("point")[i] * 16) / 16) for i in range(n_features))
    identity = F.array(*(F.lit([0.0] * i + [1.0]) for i in range(n_features)))
    return points.groupBy("group").agg(
        F.count("*").alias("members"),
        F.array(*medians).alias("center"),
        identity.alias("whitener"),
        F.lit(math.inf).alias("log_determinant"),
    )


def _trimmed_moments(
    points: DataFrame, estimates: DataFrame, n_features: int, support_fraction: float
) -> DataFrame:
    """Compute first and second moments over the closest `support_fraction` of each group."""
    moments = {f"m{i}": f"point[{i}]" for i in range(n_features)}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _lower_triangle_indices(n_features)
    }
    distance_bucket = F.expr(
        f"floor({_SHELLS_PER_DOUBLING} * log2(0.1 + {SQUARED_DISTANCE})) AS shell"
    )
    bucket_totals = (
        points.join(estimates.withColumnRenamed("log_determinant", "before"), "group")
        .groupBy("group", "members", "before", distance_bucket)
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({v}) AS {m}") for m, v in moments.items()),
        )
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("group").orderBy("shell")
    ) - F.col("n")
    bucket_weight = F.least(
        (support_fraction * F.col("members") - preceding_count) / F.col("n"), F.lit(1.0)
    )
    return (
        bucket_totals.withColumn("taken", bucket_weight)
        .where("taken > 0")
        .groupBy("group", "members", "before")
        .agg(*(F.expr(f"sum(taken * {m}) / sum(taken * n) AS {m}") for m in moments))
    )


def _estimates_from_moments(
    moments: DataFrame, n_features: int, support_fraction: float
) -> DataFrame:
    """Compute the center and the whitening matrix (inverse Cholesky factor, built row by row)."""
    # Consistency correction: a trimmed normal distribution has lower variance than the full one.
    correction = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )
    rows = (
        ", ".join(
            f"{correction}D * (m{i}_{j} - m{i} * m{j}) + {int(i == j)}"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    covariance = f"array({', '.join(f'array({row})' for row in rows)})"

    def build_sum_sql(array: str, term: str) -> str:
        return f"aggregate(transform({array}, {term}), 0D, (a, b) -> a + b)"

    factor_row = (
        f"transform(done, above -> {build_sum_sql('above', '(w, j) -> w * row[j]')})"
    )
    pivot = f"sqrt(element_at(row, -1) - {build_sum_sql('factor', 'x -> x * x')})"
    substitution_sum = build_sum_sql(
        "done", "(above, k) -> factor[k] * coalesce(get(above, j), 0D)"
    )
    next_row = f"transform(row, (x, j) -> (int(j = size(done)) - {substitution_sum}) / {pivot})"
    whitener = f"""aggregate({covariance}, cast(array() AS array<array<double>>), (done, row) ->
        concat(done, transform(array({factor_row}), factor -> {next_row})))"""
    center = f"array({', '.join(f'm{i}' for i in range(n_features))})"
    estimates = moments.selectExpr(
        "group", "members", "before", f"{center} AS center", f"{whitener} AS whitener"
    )
    log_determinant = build_sum_sql("whitener", "row -> -2 * ln(element_at(row, -1))")
    return estimates.withColumn("log_determinant", F.expr(log_determinant))


def fit_robust_covariance(
    points: DataFrame,
    n_features: int,
    support_fraction: float = 0.6,
    max_steps: int = 20,
) -> DataFrame:
    """Fit an estimate per `group`, returning `members`, `center`, `whitener` and `log_determinant`.

    Each `point` must be an array of `n_features` finite values. The estimate tolerates an outlier
    fraction of up to 1 - `support_fraction`. Iteration stops when no determinant decreases by more
    than 1%, or after `max_steps`.
    """
    with Scratch(points.sparkSession) as scratch:
        estimates = store(_initial_estimates(points, n_features), scratch)
        for _ in range(max_steps):
            moments = _trimmed_moments(points, estimates, n_features, support_fraction)
            updated_estimates = store(
                _estimates_from_moments(moments, n_features, support_fraction), scratch
            )
            estimates = updated_estimates.drop("before")
            if updated_estimates.where(
                f"before - log_determinant > {_LOG_DETERMINANT_TOLERANCE}"
            ).isEmpty():
                break
        return store(estimates)
