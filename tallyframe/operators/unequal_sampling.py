"""Probability-proportional-to-size (PPS) sampling (Madow 1949)."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, when

from tallyframe.functions.aggregates import total
from tallyframe.functions.numbers import is_finite
from tallyframe.functions.randomness import draw_uniform_scalar
from tallyframe.operators.ordering import Totals, with_running_totals
from tallyframe.operators.stratified import sample_size
from tallyframe.storage import materialize


class _InclusionScale:
    """The scale factor c such that the inclusion probabilities min(1, c * size) sum to the sample size.

    Treating the rows above a size threshold as certainty units gives the candidate factor
    (remaining sample size) / (total size of the other rows). The true factor is the maximum over all thresholds,
    so one running total over the distinct sizes replaces the usual iterative capping and rescaling.
    """

    def __init__(self, df: DataFrame, size: str, n: int | Fraction):
        self.size = col(size)
        counts = materialize(df.groupBy(size).agg(count("*").alias("_frequency")))
        frequency = col("_frequency")
        self.n_rows, n_valid, n_positive, n_sizes = counts.agg(
            total(frequency),
            total(when(is_finite(size) & (self.size >= 0), frequency)),
            total(when(self.size > 0, frequency)),
            count_if(self.size > 0),
        ).first()
        if n_valid < self.n_rows:
            raise ValueError(
                f"{size} is missing or negative in {self.n_rows - n_valid} rows."
            )
        n_sample = sample_size(n, self.n_rows)
        self.takes_all = n_positive <= n_sample
        self.factor = 0.0
        if not self.takes_all:
            weights = {
                "n_through": frequency,
                "size_through": frequency * self.size.cast("double"),
            }
            running_totals = with_running_totals(
                counts.filter(self.size > 0), [size], weights, n_rows=n_sizes
            )
            n_remaining = col("n_through") + (n_sample - n_positive)
            self.factor = running_totals.agg(
                F.max(n_remaining / col("size_through"))
            ).first()[0]

    @property
    def is_certain(self) -> Column:
        return self.size > 0 if self.takes_all else self.size * self.factor >= 1

    @property
    def probability(self) -> Column:
        return when(self.is_certain, 1.0).otherwise(self.size * self.factor)


def with_inclusion_probabilities(
    df: DataFrame, size: str, n: int | Fraction
) -> DataFrame:
    """Add `inclusion_prob`, proportional to `size` and capped at 1, for a sample size or sampling fraction `n`.

    Rows of size 0 get probability 0. If too few rows have a positive size, each of them gets probability 1.
    """
    return df.withColumn("inclusion_prob", _InclusionScale(df, size, n).probability)


def unequal_systematic_sample(
    df: DataFrame, key: str, size: str, n: int | Fraction, seed: int
) -> DataFrame:
    """Draw a systematic PPS sample at cumulative inclusion probabilities u, u + 1, u + 2, ... in `key` order.

    Adds `inclusion_prob`, `running_prob` and the random start `u`. Sizes are summed before scaling, so for
    integer sizes the result does not depend on summation order.
    """
    scale = _InclusionScale(df, size, n)
    start = 1.0 - draw_uniform_scalar(seed, "unequal systematic sample")
    weights = {
        "_n_certain": scale.is_certain.cast("int"),
        "_open_size": when(scale.is_certain, 0).otherwise(scale.size),
    }

    def cumulative_prob(totals):
        return totals["_n_certain"] + totals["_open_size"] * scale.factor

    def contains_selection_point(before: Totals, through: Totals) -> bool:
        return math.floor(cumulative_prob(before) - start) < math.floor(
            cumulative_prob(through) - start
        )

    running_totals = with_running_totals(
        df, [key], weights, n_rows=scale.n_rows, wanted=contains_selection_point
    )
    upper_bound = cumulative_prob({name: col(name) for name in weights})
    lower_bound = cumulative_prob(
        {name: col(name) - weight for name, weight in weights.items()}
    )
    return running_totals.filter(
        floor(lower_bound - start) < floor(upper_bound - start)
    ).select(
        *df.columns,
        scale.probability.alias("inclusion_prob"),
        upper_bound.alias("running_prob"),
        lit(start).alias("u"),
    )
