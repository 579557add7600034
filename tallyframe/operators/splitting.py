"""Exact-size random splits that do not shuffle the rows.

`randomSplit` gives only approximate sizes and depends on the partitioning. Instead, each row gets a seeded
random key, the cutoff keys at the target ranks are found by counting, and rows are assigned to subsets by
comparing against those cutoffs.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, when

from tallyframe.functions.randomness import random_key

BITS_PER_PASS = 10
# Collect a bucket of random keys to the driver only once it is known to contain at most this many rows.
MAX_LISTED_KEYS = 20_000

Sizes = Callable[[int], Mapping[str, int]]


def holdout_sizes(holdout_fraction: Fraction) -> Sizes:
    """Return a function that computes 'train' and 'test' sizes, rounding the holdout size up."""

    def compute_sizes(n_rows: int) -> dict[str, int]:
        n_test = math.ceil(holdout_fraction * n_rows)
        return {"train": n_rows - n_test, "test": n_test}

    return compute_sizes


def validation_sizes(holdout_fraction: Fraction) -> Sizes:
    """Return a function that computes 'train', 'validation' and 'test' sizes.

    The 'train' rows are the same as with `holdout_sizes`. The holdout is halved, with any extra row in 'test'.
    """

    def compute_sizes(n_rows: int) -> dict[str, int]:
        n_holdout = math.ceil(holdout_fraction * n_rows)
        return {
            "train": n_rows - n_holdout,
            "validation": n_holdout // 2,
            "test": n_holdout - n_holdout // 2,
        }

    return compute_sizes


class Split(NamedTuple):
    """The input rows with a `subset` column, and the row count of each subset."""

    rows: DataFrame
    sizes: Mapping[str, int]

    def subset(self, *names: str) -> DataFrame:
        """Return the rows in the named subsets."""
        return self.rows.filter(col("subset").isin(*names))


def split_exactly(
    df: DataFrame, key: str, sizes: Sizes, seed: int, purpose: str = "split"
) -> Split:
    """Randomly split the rows into subsets with the sizes given by `sizes(n_rows)`. `key` must be unique."""
    rand_key = random_key(seed, purpose, key)
    keys_df = df.select(rand_key.alias("lot"), col(key).alias("key"))
    shift = 64 - BITS_PER_PASS
    counts = _prefix_counts(keys_df, shift)
    subset_sizes = sizes(sum(counts.values()))
    *leading, last = [name for name, size in subset_sizes.items() if size] or [
        next(iter(subset_sizes))
    ]
    cutoffs = [
        _locate_rank(rank, counts)
        for rank in accumulate(subset_sizes[name] for name in leading)
    ]

    subset = lit(last)
    for name, (cutoff_rand_key, cutoff_key) in reversed(
        list(zip(leading, _collect_keys_at(keys_df, cutoffs, shift)))
    ):
        within_cutoff = (rand_key < cutoff_rand_key) | (
            (rand_key == cutoff_rand_key) & (col(key) <= cutoff_key)
        )
        subset = when(within_cutoff, name).otherwise(subset)
    return Split(df.withColumn("subset", subset), subset_sizes)


class _RowLocation(NamedTuple):
    """A row's 1-based `rank` within the bucket of `n_rows` rows whose random keys start with `prefix`."""

    prefix: int
    rank: int
    n_rows: int


def _prefix_counts(keys_df: DataFrame, shift: int) -> dict[int, int]:
    return dict(keys_df.groupBy(shiftright("lot", shift)).count().collect())


def _locate_rank(rank: int, counts: Mapping[int, int]) -> _RowLocation:
    for prefix, n_rows in sorted(counts.items()):
        if rank <= n_rows:
            return _RowLocation(prefix, rank, n_rows)
        rank -= n_rows
    raise ValueError("The subset sizes add up to more rows than there are.")


def _collect_keys_at(
    keys_df: DataFrame, locations: Sequence[_RowLocation], shift: int
) -> list[tuple]:
    """Find the (random key, key) at each location by radix selection. Each pass shrinks the buckets about 1000x."""
    if not locations:
        return []
    candidates = keys_df.filter(
        shiftright("lot", shift).isin([loc.prefix for loc in locations])
    )
    if all(loc.n_rows <= MAX_LISTED_KEYS for loc in locations):
        sorted_rows = sorted(candidates.collect())
        return [
            [row for row in sorted_rows if row.lot >> shift == loc.prefix][loc.rank - 1]
            for loc in locations
        ]
    if shift < BITS_PER_PASS:
        raise ValueError("A split needs a unique key, but many rows share one.")
    counts = _prefix_counts(candidates, shift - BITS_PER_PASS)
    refined_locations = [
        _locate_rank(
            loc.rank,
            {p: n for p, n in counts.items() if p >> BITS_PER_PASS == loc.prefix},
        )
        for loc in locations
    ]
    return _collect_keys_at(keys_df, refined_locations, shift - BITS_PER_PASS)
