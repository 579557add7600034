"""Descriptive aggregates for `agg`. All use map-side partial aggregation, so skewed keys add no extra cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from tallyframe.functions.columns import ColumnOrName, as_column


def strict_mean(value: ColumnOrName) -> Column:
    """Return the group mean, or null if any value is null. Use `avg` to ignore nulls."""
    return when(count(value) == count("*"), avg(value))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the frequency-weighted mean, or null if the weights sum to 0."""
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def row_count(frequency: ColumnOrName | None) -> Column:
    """Count rows, weighted by `frequency` if given."""
    return count("*") if frequency is None else F.sum(frequency)


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return Pearson's r over rows where both values are non-null, or null if either is constant over those rows.

    On a constant column, `corr` fails in ANSI mode or returns floating-point noise after merging partial
    aggregates, so constant columns are detected by comparing min and max.
    """
    x, y = as_column(x), as_column(y)
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    denominator = sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))
    return when(both_vary, try_divide(regr_sxy(y, x), denominator))
