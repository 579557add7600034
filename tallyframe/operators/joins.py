"""Equi-joins that choose a join strategy from row counts and handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, equal_null

from tallyframe.functions.columns import all_of
from tallyframe.storage import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_HOT_KEYS = 1_000
HOT_KEY_SAMPLE_FRACTION = 0.01


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if `n_rows` is within the broadcast limit, and a sort-merge join otherwise.

    `n_rows` is an upper bound on the row count. The DataFrame is assumed to be narrow.
    """
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null keys match as they do in `groupBy`."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_condition = all_of(
        equal_null(name, alias) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a lookup table with at most `lookup_rows` rows in total and only a few per key.

    A small lookup is broadcast. For a large one, only the entries for hot keys are broadcast, so rows with
    those keys avoid the shuffle; the rest use a sort-merge join. Hot keys are detected by sampling, which
    affects only the join strategy, never the result. `how` must be "inner" or a left join type.
    """
    if lookup_rows <= MAX_BROADCAST_ROWS:
        return null_safe_join(rows, broadcast(lookup), on, how)
    sample_counts = (
        rows.select(*on).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*on).count()
    )
    hot_keys = broadcast(
        materialize(
            sample_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).select(*on)
        )
    )
    lookup = materialize(lookup)
    hot_rows, hot_lookup = (
        null_safe_join(df, hot_keys, on, "left_semi") for df in (rows, lookup)
    )
    hot_joined = null_safe_join(hot_rows, broadcast(hot_lookup), on, how)
    cold_joined = null_safe_join(
        null_safe_join(rows, hot_keys, on, "left_anti"), lookup.hint("merge"), on, how
    )
    return hot_joined.unionByName(cold_joined)
