"""Minimum covariance determinant (MCD) estimation for any number of groups at once, using built-in Spark operations.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's rows whose covariance has the
smallest determinant. Concentration steps (C-steps) approximate it starting from the median: select the rows closest
to the current estimate, then re-estimate from them. See Rousseeuw and Van Driessen, "A fast algorithm for the minimum
covariance determinant estimator" (1999), and Boudt et al., "The minimum regularized covariance determinant
estimator" (2020).

No group is sorted or collected. Each step sums moments into narrow distance bins with a partial aggregation, then
selects bins in order of increasing distance. The small covariance matrices are factorized with array expressions.
"""

from bisect import bisect
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    count,
    element_at,
    expr,
    greatest,
    hypot,
    least,
    lit,
    log,
    log2,
    percentile,
    shiftright,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from tallyframe.llm.frames import let, store
from tallyframe.models.inference import chi_square_tail
from tallyframe.operators.joins import join_lookup
from tallyframe.storage import keeps_only_result

SUPPORT_FRACTION = 0.75
REWEIGHTING_QUANTILE = 0.975
BINS_PER_DOUBLING = 24
# Iteration stops once no group's log-determinant drops by more than this. The floors bound the log-determinant from
# below, which guarantees termination.
TOLERANCE = 0.01
# The interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the quantile of a chi-square distribution with `dof` degrees of freedom, to three decimals."""
    return (
        bisect(
            range(10**7),
            False,
            key=lambda i: chi_square_tail(i / 1e3, dof) <= 1 - probability,
        )
        / 1e3
    )


def squared_mahalanobis_distance() -> Column:
    """Return the squared Mahalanobis distance of each row's `vector`, using the joined `center` and `factor`."""
    centered = zip_with("vector", "center", lambda value, center: value - center)
    return let(
        let(centered, lambda x: _forward_solve(col("factor"), x)), lambda z: _dot(z, z)
    )


@keeps_only_result
def robust_estimates(
    rows: DataFrame, by: Sequence[str], floors: Sequence[float]
) -> DataFrame:
    """Return `n_rows`, the robust `center` of `vector` and the Cholesky `factor` of its covariance for each group.

    The square of each dimension's floor is added to its variance. This keeps the estimate defined even if most rows
    have the same value in a dimension, and differences smaller than the floor never make a row an outlier.
    """
    n_dims = len(floors)
    estimates = store(_estimate_from_quartiles(rows, by, floors))
    n_groups = estimates.count()
    distance_window = Window.partitionBy(*by).orderBy("shell")
    remaining_support = (
        SUPPORT_FRACTION * F.sum("n").over(Window.partitionBy(*by))
        - F.sum("n").over(distance_window)
        + col("n")
    )
    support_weight = greatest(least(remaining_support / col("n"), lit(1.0)), lit(0.0))
    while not estimates.filter(
        col("before") - _log_determinant() > TOLERANCE
    ).isEmpty():
        bins = _aggregate_bin_moments(
            join_lookup(rows, estimates, by, n_groups), by, n_dims
        )
        estimates = store(
            _estimate_from_bins(
                bins.withColumn("weight", support_weight), by, floors, SUPPORT_FRACTION
            )
        )

    # Reweighting step: including all inliers of the raw estimate greatly improves statistical efficiency.
    is_inlier = col("shell") <= _distance_bin(
        lit(chi_square_quantile(REWEIGHTING_QUANTILE, n_dims))
    )
    bins = _aggregate_bin_moments(
        join_lookup(rows, estimates, by, n_groups), by, n_dims
    )
    weighted = bins.withColumn("weight", when(is_inlier, 1.0).otherwise(support_weight))
    return _estimate_from_bins(weighted, by, floors, REWEIGHTING_QUANTILE).drop(
        "before"
    )


def _dot(left: Column, right: Column) -> Column:
    """Return the dot product, truncated to the length of the shorter array."""
    products = zip_with(left, right, lambda a, b: coalesce(a * b, lit(0.0)))
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _forward_solve(factor: Column, values: Column) -> Column:
    """Solve `factor @ z = values` by forward substitution, giving one element per row of the lower-triangular factor."""

    def solve_row(z: Column, row: Column) -> Column:
        return array_append(z, (values[size(z)] - _dot(row, z)) / row[size(z)])

    return aggregate(factor, array().cast("array<double>"), solve_row)


def _cholesky(matrix: Column) -> Column:
    """Return the Cholesky factor of a positive definite matrix. Both are stored as rows of the lower triangle."""

    def append_row(factor: Column, row: Column) -> Column:
        new_row = let(
            _forward_solve(factor, row),
            lambda z: array_append(z, sqrt(row[size(z)] - _dot(z, z))),
        )
        return array_append(factor, new_row)

    return aggregate(matrix, array().cast("array<array<double>>"), append_row)


def _log_determinant() -> Column:
    return aggregate(
        "factor", lit(0.0), lambda total, row: total + 2 * log(element_at(row, -1))
    )


def _distance_bin(distance: Column) -> Column:
    return F.floor(log2(1 + 16 * distance) * BINS_PER_DOUBLING)


def _estimate_from_quartiles(
    rows: DataFrame, by: Sequence[str], floors: Sequence[float]
) -> DataFrame:
    """Compute the initial estimate: medians and a diagonal covariance based on the interquartile range.

    Rounding limits the number of distinct values that the exact percentile aggregation has to count.
    """
    rounded = (
        F.round(col("vector")[i] / floor * 4) * floor / 4
        for i, floor in enumerate(floors)
    )
    all_quartiles = array(
        *(percentile(values, [0.25, 0.5, 0.75]) for values in rounded)
    )
    groups = rows.groupBy(*by).agg(
        count("*").alias("n_rows"), all_quartiles.alias("quartiles")
    )

    def build_factor_row(quartiles: Column, i: Column) -> Column:
        stddev = hypot((quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(list(floors))[i])
        return array_append(array_repeat(lit(0.0), i), stddev)

    center = transform("quartiles", lambda quartiles: quartiles[1])
    factor = transform("quartiles", build_factor_row)
    return groups.withColumns(
        {"center": center, "factor": factor, "before": lit(float("inf"))}
    ).drop("quartiles")


def _aggregate_bin_moments(
    rows: DataFrame, by: Sequence[str], n_dims: int
) -> DataFrame:
    x = [col("vector")[i] for i in range(n_dims)]
    binned = rows.select(
        *by,
        "vector",
        _distance_bin(squared_mahalanobis_distance()).alias("shell"),
        _log_determinant().alias("before"),
    )
    return binned.groupBy(*by, "before", "shell").agg(
        count("*").alias("n"),
        array(*map(F.sum, x)).alias("sums"),
        array(*(F.sum(x[i] * x[j]) for i in range(n_dims) for j in range(i + 1))).alias(
            "products"
        ),
    )


def _estimate_from_bins(
    bins: DataFrame, by: Sequence[str], floors: Sequence[float], fraction: float
) -> DataFrame:
    """Estimate the mean and covariance from weighted distance bins.

    A consistency factor corrects for the variance lost by truncating a normal distribution to its central `fraction`.
    """
    n_dims = len(floors)
    consistency_factor = fraction / (
        1 - chi_square_tail(chi_square_quantile(fraction, n_dims), n_dims + 2)
    )

    def weighted_means(name: str, length: int) -> Column:
        return array(
            *(
                expr(f"sum(weight * {name}[{i}]) / sum(weight * n)")
                for i in range(length)
            )
        )

    moments = bins.groupBy(*by, "before").agg(
        F.sum("n").alias("n_rows"),
        weighted_means("sums", n_dims).alias("center"),
        weighted_means("products", n_dims * (n_dims + 1) // 2).alias("products"),
    )

    def build_covariance_row(mean: Column, i: Column) -> Column:
        def compute_entry(product: Column, j: Column) -> Column:
            ridge = when(i == j, lit(list(floors))[i] ** 2).otherwise(0.0)
            return consistency_factor * (product - mean * col("center")[j]) + ridge

        return transform(
            F.slice("products", shiftright(i * (i + 1), 1) + 1, i + 1), compute_entry
        )

    return moments.withColumn(
        "factor", _cholesky(transform("center", build_covariance_row))
    ).drop("products")
