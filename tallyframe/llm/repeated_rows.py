"""Skew handling for rows duplicated many times under one id, which salting on column values cannot separate."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyframe.llm.frames import skew_safe_join, store

# Ids with up to this many rows pass through unchanged, which grows a shard by at most this factor.
MAX_REPEATS = 4


def find_hot_ids(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Return each `doc_id` (including null) with more than `max_rows` rows, or None. Reads no other column."""
    hot_ids = (
        df.groupBy("doc_id").count().filter(col("count") > max_rows).select("doc_id")
    )
    return hot_ids if hot_ids.count() else None


def reduce_hot_id_rows(
    df: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
) -> DataFrame:
    """Apply `reduce_fn` to the rows of ids that occur more than `MAX_REPEATS` times.

    `reduce_fn` must reduce rows map-side, before its shuffle. Other rows are not shuffled, so a corpus without hot
    ids only pays for the count.
    """
    hot_ids = find_hot_ids(df, MAX_REPEATS)
    if hot_ids is None:
        return df
    reduced = store(reduce_fn(skew_safe_join(df, hot_ids, ["doc_id"], "left_semi")))
    return skew_safe_join(df, hot_ids, ["doc_id"], "left_anti").union(reduced)
