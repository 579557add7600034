"""Linear feature scaling. Fit and transform are separate steps, so held-out rows can be excluded from fitting."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, stddev_pop, when

from tallyframe.functions.numbers import finite_or_null, is_finite
from tallyframe.operators.reshaping import nullify_non_finite


@dataclass(frozen=True)
class Scaler:
    """A fitted linear scaler. `anchors` holds the values that map to 0 and 1 for each column."""

    anchors: Mapping[str, tuple[float, float]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with scaled values. Columns constant at fit time map to 0, missing values to null."""
        return df.withColumns(
            {name: _rescale(name, *anchors) for name, anchors in self.anchors.items()}
        )


def _rescale(name: str, low: float, high: float) -> Column:
    if low == high:
        return when(is_finite(name), 0.0)
    if math.isinf(high - low):
        return (finite_or_null(name) / 2 - low / 2) / (high / 2 - low / 2)
    return (finite_or_null(name) - low) / (high - low)


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str], *aggregates: Callable[[str], Column]
) -> dict[str, tuple]:
    """Aggregate the finite values of each column, returning zeros for columns that have none."""
    agg_exprs = (
        array(*(aggregate(name) for aggregate in aggregates)) for name in columns
    )
    stats = nullify_non_finite(df, columns).agg(*agg_exprs).first()
    return {
        name: tuple(float(value or 0) for value in values)
        for name, values in zip(columns, stats)
    }


def fit_min_max_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps the range of each column's finite values to [0, 1]."""
    return Scaler(_compute_column_stats(df, columns, F.min, F.max))


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that standardises each column's finite values to mean 0 and standard deviation 1.

    The anchors are rounded to ten significant digits, because the trailing digits depend on row order and
    training would amplify the differences.
    """
    moments = _compute_column_stats(df, columns, avg, stddev_pop)
    return Scaler(
        {
            name: (float(f"{mean:.9e}"), float(f"{mean + sd:.9e}"))
            for name, (mean, sd) in moments.items()
        }
    )
