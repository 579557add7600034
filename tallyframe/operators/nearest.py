"""Nearest-value join: an as-of join that searches both backward and forward."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tallyframe.functions.columns import all_of, nested_literal
from tallyframe.functions.numbers import is_finite
from tallyframe.operators.slicing import SLICE, with_search_position, with_slices
from tallyframe.storage import cached, materialize

# Maximum number of distinct candidate values to search as an array literal, which avoids shuffling the rows.
MAX_INLINE_CANDIDATES = 1_024


def nearest_value_join(
    rows: DataFrame, candidates: DataFrame, value: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the `match_key` and `match_value` of the candidate with the closest value in each row's group.

    Both DataFrames must have the `value` and `by` columns, with matching types; `key` is any sortable column
    of `candidates`. Ties in either direction are broken by the smallest key. Every row is returned once. The
    match is null if the group key is null, the group has no candidates, or the row's value is not finite.
    """
    search_key = struct(*by, value)
    is_valid = is_finite(value) & all_of(isnotnull(name) for name in by)
    distinct_candidates = (
        candidates.filter(is_valid)
        .groupBy(*by, value)
        .agg(F.min(key).alias("_key"))
        .select(search_key.alias("spot"), col("_key").alias("key"))
    )
    keyed_df = rows.withColumn("_spot", search_key)
    with cached(distinct_candidates):
        candidate_rows = distinct_candidates.take(MAX_INLINE_CANDIDATES + 1)
        if len(candidate_rows) <= MAX_INLINE_CANDIDATES:
            with_bounds = _add_bounds_by_search(
                keyed_df, candidate_rows, distinct_candidates.schema
            )
        else:
            with_bounds = _add_bounds_by_merge(
                keyed_df, materialize(distinct_candidates)
            )

    def distance_to(bound: Column) -> Column:
        same_group = all_of(bound["spot"][name] == col(name) for name in by)
        return when(
            same_group & is_finite(value), F.abs(bound["spot"][value] - col(value))
        )

    below, above = col("_below"), col("_above")
    dist_below = col("_gap_below")
    dist_above = col("_gap_above")
    prefer_above = (dist_above < dist_below) | (
        (dist_above == dist_below) & (above["key"] < below["key"])
    )
    match = (
        when(prefer_above, above)
        .when(dist_below.isNotNull(), below)
        .when(dist_above.isNotNull(), above)
    )
    return (
        with_bounds.withColumns(
            {"_gap_below": distance_to(below), "_gap_above": distance_to(above)}
        )
        .withColumn("_match", match)
        .select(
            *rows.columns,
            col("_match.key").alias("match_key"),
            col("_match.spot")[value].alias("match_value"),
        )
    )


def _add_bounds_by_search(
    keyed_df: DataFrame, candidates: list[Row], schema: StructType
) -> DataFrame:
    """Add the nearest candidates `_below` and `_above` each row using binary search."""
    entries = sort_array(
        nested_literal(
            [row.asDict(recursive=True) for row in candidates], ArrayType(schema)
        )
    )
    indexed_df = with_search_position(
        keyed_df, "_place", entries["spot"], len(candidates), col("_spot")
    )
    position = col("_place")
    return indexed_df.withColumns(
        {"_below": get(entries, position - 1), "_above": get(entries, position)}
    )


def _add_bounds_by_merge(keyed_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the nearest candidates `_below` and `_above` each row by sorting both inputs together in range slices.

    Rows are salted with a hash to spread a skewed value across several slices. Candidates have a null salt,
    so they sort before rows with the same value.
    """
    candidate_df = candidates.select(
        col("spot").alias("_spot"), struct("spot", "key").alias("_offer")
    )
    merged = keyed_df.withColumn("_spread", xxhash64("*")).unionByName(
        candidate_df, allowMissingColumns=True
    )
    order = [
        *(col("_spot")[name] for name in candidate_df.schema["_spot"].dataType.names),
        col("_spread"),
    ]
    sliced = with_slices(merged, order, merged.count())
    preceding_candidate, following_candidate = _slice_boundary_candidates(sliced)
    slice_window = Window.partitionBy(SLICE).orderBy(*order)
    bounds = {
        "_below": coalesce(
            expr("lag(_offer) IGNORE NULLS").over(slice_window), preceding_candidate
        ),
        "_above": coalesce(
            expr("lead(_offer) IGNORE NULLS").over(slice_window), following_candidate
        ),
    }
    return sliced.withColumns(bounds).filter(isnull("_offer"))


def _slice_boundary_candidates(sliced: DataFrame) -> tuple[Column, Column]:
    """Return the last candidate before a row's slice and the first after it. Collects one row per slice."""
    slice_bounds = (
        sliced.filter(isnotnull("_offer"))
        .groupBy(SLICE)
        .agg(F.min("_offer").alias("first"), F.max("_offer").alias("last"))
    )
    preceding = []
    following = []
    last_candidate = None
    for row in sorted(slice_bounds.collect(), key=lambda row: row[SLICE]):
        bounds = row.asDict(recursive=True)
        preceding += [last_candidate] * (row[SLICE] + 1 - len(preceding))
        following += [bounds["first"]] * (row[SLICE] - len(following))
        last_candidate = bounds["last"]
    preceding.append(last_candidate)
    array_type = ArrayType(sliced.schema["_offer"].dataType)
    slice_id = col(SLICE)
    return (
        get(
            nested_literal(preceding, array_type),
            least(slice_id, lit(len(preceding) - 1)),
        ),
        get(nested_literal(following, array_type), slice_id),
    )
