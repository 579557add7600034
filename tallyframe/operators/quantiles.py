"""Exact and approximate quartiles, box plot statistics and outliers, per group."""

import math
from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from tallyframe.functions.aggregates import row_count, total
from tallyframe.functions.numbers import is_finite
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.ordering import compute_group_sizes, with_group_running_totals
from tallyframe.operators.reshaping import nullify_non_finite
from tallyframe.storage import materialize

# The column of `Distribution.counts` that holds each value's frequency.
FREQUENCY = "_frequency"

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FIVE_NUMBERS = ("min_value", *QUARTILES, "max_value")

FENCE_IQR_MULTIPLIER = 1.5
# A value that falls outside a Tukey fence only through floating-point error is not an outlier.
FENCE_TOLERANCE = 1e-9


class QuantileRule(Enum):
    """Method for computing the rank of quantile p among n sorted values. Fractional ranks interpolate linearly."""

    LINEAR = "linear"
    HAZEN = "hazen"
    HINGES = "hinges"

    def rank(self, n: Column, p: float) -> Column:
        """Return the one-based rank: (n - 1)p + 1, np + 0.5, or that of Tukey's hinges (the median of each half)."""
        if self is QuantileRule.LINEAR or p == 0.5:
            return (n - 1) * p + 1
        if self is QuantileRule.HAZEN:
            return least(greatest(n * p + 0.5, lit(1.0)), n)
        depth = floor((n + 3) / 2) / 2
        return depth if p < 0.5 else n + 1 - depth


class Distribution:
    """Per-group frequency distribution of a column's finite values, computed once for order statistics.

    Rows are first aggregated to one count per distinct value, so duplicates add no further cost. Large groups
    are then split into range slices, and only slices containing a requested rank are sorted. Unlike with
    `percentile`, no task ever holds all values of a large group. For pre-aggregated input, pass the name of
    the count column as `frequency`.
    """

    def __init__(
        self, df: DataFrame, value: str, by: Sequence[str], frequency: str | None = None
    ):
        if not by:
            raise ValueError(
                "Name at least one grouping column; `melt` adds one to an ungrouped table."
            )
        self.value = value
        self.by = list(by)
        self.rows = df.filter(is_finite(value))
        self.counts = materialize(
            self.rows.groupBy(*by, value).agg(row_count(frequency).alias(FREQUENCY))
        )
        self.sizes = compute_group_sizes(self.counts, by)

    def five_numbers(self, rule: QuantileRule = QuantileRule.LINEAR) -> DataFrame:
        """Return each group's count `n` and five-number summary: `min_value`, `q1`, `median`, `q3` and `max_value`."""
        n = col("_rank_total")
        ranks = [lit(1.0), *(rule.rank(n, p) for p in QUARTILES.values()), n]

        def contains_rank(
            start: Mapping[str, Column], end: Mapping[str, Column]
        ) -> Column:
            return exists(
                array(*ranks),
                lambda rank: (start["_rank"] < rank) & (rank < end["_rank"] + 1),
            )

        weights = {"_rank": FREQUENCY}
        return (
            with_group_running_totals(
                self.counts, self.by, [self.value], weights, self.sizes, contains_rank
            )
            .groupBy(*self.by, n)
            .agg(
                *(
                    self._value_at(rank).alias(name)
                    for name, rank in zip(FIVE_NUMBERS, ranks)
                )
            )
            .withColumnRenamed("_rank_total", "n")
        )

    def box_stats(self, rule: QuantileRule = QuantileRule.LINEAR) -> DataFrame:
        """Return the five-number summary plus `whisker_low`, `whisker_high` and `n_outliers`.

        The whiskers are the minimum and maximum values within the Tukey fences.
        """
        is_inlier = isnull("side")
        return (
            self._with_side(self.counts, self.five_numbers(rule))
            .groupBy(*self.by, "n", *FIVE_NUMBERS)
            .agg(
                F.min(when(is_inlier, col(self.value))).alias("whisker_low"),
                F.max(when(is_inlier, col(self.value))).alias("whisker_high"),
                total(when(~is_inlier, col(FREQUENCY))).alias("n_outliers"),
            )
        )

    def outliers(self, rule: QuantileRule = QuantileRule.LINEAR) -> DataFrame:
        """Return the input rows outside their group's Tukey fences, with `side` set to 'low' or 'high'."""
        flagged_df = self._with_side(
            self.rows, self.five_numbers(rule).select(*self.by, "q1", "q3")
        )
        return flagged_df.filter(isnotnull("side")).select(*self.rows.columns, "side")

    def _value_at(self, rank: Column) -> Column:
        value = col(self.value)
        cumulative_count = col("_rank")
        lower = F.min(when(cumulative_count >= floor(rank), value))
        upper = F.min(when(cumulative_count >= rank, value))
        return lower + (rank - floor(rank)) * (upper - lower)

    def _with_side(self, df: DataFrame, quartiles: DataFrame) -> DataFrame:
        value = col(self.value)
        q1 = col("q1")
        q3 = col("q3")
        margin = FENCE_IQR_MULTIPLIER * (q3 - q1)
        side = when(value < q1 - margin - FENCE_TOLERANCE, "low").when(
            value > q3 + margin + FENCE_TOLERANCE, "high"
        )
        return join_lookup(df, quartiles, self.by, self.sizes.n_groups).withColumn(
            "side", side
        )


def approximate_five_numbers(
    df: DataFrame, measures: Sequence[str], by: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute a single-pass five-number summary for each group and `measure` with at least one finite value.

    `n`, the minimum and the maximum are exact. Quartiles have a rank error of at most `rank_error` * n.
    """

    def summarize(measure: str) -> Column:
        # Give the sketch half the error budget to allow for rank rounding in small groups.
        quartiles = percentile_approx(
            measure, list(QUARTILES.values()), math.ceil(2 / rank_error)
        )
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("n"),
            F.min(measure).alias("min_value"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max(measure).alias("max_value"),
        )

    # Keep measures in wide format: Spark falls back to sort-based aggregation at 128 groups of sketches per task.
    summaries = (
        nullify_non_finite(df, measures)
        .groupBy(*by)
        .agg(array(*map(summarize, measures)).alias("summaries"))
    )
    return summaries.select(*by, inline("summaries")).filter(col("n") > 0)
