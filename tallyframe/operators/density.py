"""Gaussian kernel density estimation per group."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullif,
    rint,
    sequence,
    sqrt,
    try_divide,
)

from tallyframe.functions.aggregates import total, weighted_mean
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.quantiles import FIVE_NUMBERS, FREQUENCY, Distribution
from tallyframe.storage import materialize

# Replacing values by their mean in bins 1/16 of a bandwidth wide changes a curve by under 0.05% of a kernel's peak.
BINS_PER_BANDWIDTH = 16
# At six bandwidths from its centre, a kernel has decayed to 2e-8 of its peak.
KERNEL_RADIUS = 6


def silverman_bandwidths(distribution: Distribution) -> DataFrame:
    """Compute `n` and `bandwidth` = 0.9 min(sd, IQR / 1.34) n^(-1/5) for each group with at least two distinct values.

    If the interquartile range is 0, only the standard deviation is used.
    """
    by = distribution.by
    n = col("n")
    frequency = col(FREQUENCY)
    # The median is within one standard deviation of the mean, so centring on it avoids catastrophic cancellation.
    offset = col(distribution.value) - col("median")
    sum_of_squares = (
        F.sum(frequency * offset * offset) - F.sum(frequency * offset) ** 2 / n
    )
    spread = least("sd", nullif(col("q3") - col("q1"), lit(0.0)) / 1.34)
    return (
        join_lookup(
            distribution.counts,
            distribution.five_numbers(),
            by,
            distribution.sizes.n_groups,
        )
        .groupBy(*by, "n", *FIVE_NUMBERS)
        .agg(sqrt(try_divide(sum_of_squares, n - 1)).alias("sd"))
        .filter(col("min_value") < col("max_value"))
        .select(*by, "n", (0.9 * spread * F.pow("n", -0.2)).alias("bandwidth"))
    )


def kernel_density(
    distribution: Distribution, low: Column, high: Column, n_points: int = 512
) -> DataFrame:
    """Return `x`, `n`, `bandwidth` and the estimated `density` at x for each group and `grid_no`.

    The grid is evenly spaced from `low` to `high`, which may depend on the grouping columns. Values are aggregated
    into narrow bins, and each bin contributes only to grid points within the kernel radius, so the cost after
    counting is nearly independent of the row count.
    """
    value, by = distribution.value, distribution.by
    bandwidths = materialize(silverman_bandwidths(distribution))
    group_cols = [*by, "n", "bandwidth"]
    bandwidth = col("bandwidth")
    center = col("center")
    max_index = n_points - 1

    def to_grid_index(position: Column) -> Column:
        return least(
            greatest((position - low) / (high - low) * max_index, lit(0.0)),
            lit(float(max_index)),
        )

    radius = KERNEL_RADIUS * bandwidth
    grid_indices = sequence(
        floor(to_grid_index(center - radius)), ceil(to_grid_index(center + radius))
    )
    x = low + col("grid_no") / max_index * (high - low)
    z = (x - center) / bandwidth
    contributions = (
        join_lookup(distribution.counts, bandwidths, by, distribution.sizes.n_groups)
        .groupBy(*group_cols, rint(col(value) / bandwidth * BINS_PER_BANDWIDTH))
        .agg(
            weighted_mean(value, FREQUENCY).alias("center"),
            F.sum(FREQUENCY).alias(FREQUENCY),
        )
        .withColumn("grid_no", explode(grid_indices))
        .select(
            *group_cols, "grid_no", (col(FREQUENCY) * exp(-0.5 * z * z)).alias("mass")
        )
    )
    full_grid = bandwidths.withColumn(
        "grid_no", explode(sequence(lit(0), lit(max_index)))
    )
    density = total("mass") / (col("n") * bandwidth * math.sqrt(2 * math.pi))
    return (
        contributions.unionByName(full_grid, allowMissingColumns=True)
        .groupBy(*group_cols, "grid_no")
        .agg(density.alias("density"))
        .select(
            *by, col("grid_no").cast("int"), x.alias("x"), "n", "bandwidth", "density"
        )
    )
