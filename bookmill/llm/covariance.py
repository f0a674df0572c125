"""Per-group minimum covariance determinant (MCD) estimation, using only built-in expressions.

The estimate is the mean and covariance of the subset of a group's points with the smallest covariance determinant.
It is found by concentration steps (Rousseeuw and Van Driessen, 1999): select the points nearest to the current
estimate and refit on them. Each group is initialised from both its mean and its median, and the better fit is kept.

No step sorts or collects a group's points. Moments are aggregated into narrow distance buckets and the nearest buckets
are kept, the last with a fractional weight. Estimates are stored in tables, so the method scales to many groups.

Points have coordinate columns x0, x1, ... An estimate has mean columns m0, m1, ... and, for j <= i, covariance columns
c<i>_<j> holding the result of Gaussian elimination. Every covariance is regularised with the identity matrix, so it is
invertible even if a coordinate is mostly constant. Scale coordinates so that a difference of 1 is negligible.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from bookmill.operators.joins import skew_join
from bookmill.scratch import materialize

_DISTANCE_BUCKET_SQL = "least(int(16 * ln(1 + distance2)), 128)"
_ESTIMATES_PER_FILE = 2_000


def fit_mcd(
    points: DataFrame,
    num_dims: int,
    scratch_dir: str,
    support_fraction: float = 0.75,
    tolerance: float = 0.02,
    max_steps: int = 12,
) -> DataFrame:
    """Fit one MCD estimate per value of `group`, a non-null column of the materialised DataFrame `points`.

    Args:
        num_dims: number of coordinates per point.
        scratch_dir: shared folder for intermediate tables. It must exist for as long as the result is in use.
        support_fraction: fraction of each group used for the estimate; the remaining points may be outliers.
        tolerance: convergence threshold. Iteration stops when no log-determinant decreases by more than this.
    """
    # Consistency correction: the central points of a normal distribution underestimate its covariance by a known factor.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, num_dims), num_dims + 2
    )
    estimates = materialize(
        _factorize_covariance(_compute_initial_estimates(points, num_dims), num_dims),
        scratch_dir,
    )
    num_files = math.ceil((estimates.count() + 1) / _ESTIMATES_PER_FILE)
    for step in range(max_steps):
        moments = _compute_support_moments(
            with_distances(points, estimates, num_dims, "inner"),
            num_dims,
            support_fraction,
            consistency_factor,
        )
        estimates = materialize(
            _factorize_covariance(moments, num_dims).repartition(num_files), scratch_dir
        )
        if (
            step
            and estimates.filter(f"earlier_log_det - log_det > {tolerance}").isEmpty()
        ):
            break
    rank = row_number().over(Window.partitionBy("group").orderBy("log_det", "start"))
    return materialize(
        estimates.withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank", "earlier_log_det"),
        scratch_dir,
    )


def with_distances(
    points: DataFrame, estimates: DataFrame, num_dims: int, how: str = "left"
) -> DataFrame:
    """Join each point to its group's estimate and add `distance2`, the squared Mahalanobis distance."""
    df = skew_join(points, estimates, "group", how)
    for i in range(num_dims):
        substitution_terms = "".join(f" - c{i}_{k} / c{k}_{k} * r{k}" for k in range(i))
        df = df.selectExpr("*", f"x{i} - m{i}{substitution_terms} AS r{i}")
    return df.selectExpr(
        "*",
        " + ".join(f"r{i} * r{i} / c{i}_{i}" for i in range(num_dims))
        + " AS distance2",
    )


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    shape = degrees_of_freedom / 2
    half_value = value / 2
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in range(1000)
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if chi_square_cdf(mid, degrees_of_freedom) < probability
            else (low, mid)
        )
    return high


def _entries(num_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for j, i in combinations_with_replacement(range(num_dims), 2)]


def _compute_initial_estimates(points: DataFrame, num_dims: int) -> DataFrame:
    """Compute two initial estimates per group: classical (mean, covariance) and robust (median, IQR-based variance)."""
    summary = points.groupBy("group").agg(
        *(F.expr(f"avg(x{i}) AS m{i}") for i in range(num_dims)),
        *(
            F.expr(f"avg(x{i} * x{j}) - avg(x{i}) * avg(x{j}) AS c{i}_{j}")
            for i, j in _entries(num_dims)
        ),
        *(
            F.expr(f"approx_percentile(x{i}, array(0.25, 0.5, 0.75), 100) AS q{i}")
            for i in range(num_dims)
        ),
    )
    classical = [f"m{i}" for i in range(num_dims)] + [
        f"c{i}_{j}" for i, j in _entries(num_dims)
    ]
    robust = [f"q{i}[1] AS m{i}" for i in range(num_dims)] + [
        f"{f'pow((q{i}[2] - q{i}[0]) / 1.349, 2)' if i == j else '0D'} AS c{i}_{j}"
        for i, j in _entries(num_dims)
    ]
    estimate_structs = (
        f"struct({start_id} AS start, {', '.join(fields)})"
        for start_id, fields in enumerate((classical, robust))
    )
    return summary.selectExpr("group", f"inline(array({', '.join(estimate_structs)}))")


def _compute_support_moments(
    points_with_distances: DataFrame,
    num_dims: int,
    support_fraction: float,
    consistency_factor: float,
) -> DataFrame:
    """Compute the mean and covariance of the nearest `support_fraction` of points per group and initialisation."""
    moment_exprs = {f"s{i}": f"x{i}" for i in range(num_dims)} | {
        f"s{i}_{j}": f"x{i} * x{j}" for i, j in _entries(num_dims)
    }
    buckets = points_with_distances.groupBy(
        "group", "start", "log_det", F.expr(f"{_DISTANCE_BUCKET_SQL} AS shell")
    ).agg(
        F.expr("count(*) AS n"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in moment_exprs.items()),
    )
    support_size_sql = (
        f"ceil({support_fraction} * sum(n) OVER (PARTITION BY group, start))"
    )
    preceding_count_sql = "(sum(n) OVER (PARTITION BY group, start ORDER BY shell) - n)"
    return (
        buckets.selectExpr(
            "*",
            f"least(1D, double({support_size_sql} - {preceding_count_sql}) / n) AS taken",
        )
        .filter("taken > 0")
        .groupBy("group", "start", "log_det")
        .agg(
            *(
                F.expr(f"sum(taken * {name}) / sum(taken * n) AS {name}")
                for name in moment_exprs
            )
        )
        .selectExpr(
            "group",
            "start",
            "log_det AS earlier_log_det",
            *(f"s{i} AS m{i}" for i in range(num_dims)),
            *(
                f"{consistency_factor}D * (s{i}_{j} - s{i} * s{j}) AS c{i}_{j}"
                for i, j in _entries(num_dims)
            ),
        )
    )


def _factorize_covariance(estimates: DataFrame, num_dims: int) -> DataFrame:
    """Add the identity matrix, apply Gaussian elimination and compute `log_det` from the resulting diagonal."""
    estimates = estimates.withColumns(
        {f"c{i}_{i}": F.expr(f"c{i}_{i} + 1") for i in range(num_dims)}
    )
    for k in range(num_dims - 1):
        remaining = [(i, j) for i, j in _entries(num_dims) if j > k]
        estimates = estimates.withColumns(
            {
                f"c{i}_{j}": F.expr(f"c{i}_{j} - c{i}_{k} * c{j}_{k} / c{k}_{k}")
                for i, j in remaining
            }
        )
    return estimates.selectExpr(
        "*", " + ".join(f"ln(c{i}_{i})" for i in range(num_dims)) + " AS log_det"
    )
