"""Row numbers, running totals and top-N rows, without a single-partition sort.

An `order` sorts ascending with nulls first and must have no ties. Negate a numeric column to sort descending,
and put `isnull(column)` before a column to sort its nulls last. `n_rows` is only used to size the range slices;
passing a known count or a rough upper bound saves a scan.
"""

from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnotnull, lit
from pyspark.sql.types import ArrayType

from tallyframe.functions.aggregates import total
from tallyframe.functions.columns import ColumnOrName, nested_literal
from tallyframe.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    null_safe_join,
)
from tallyframe.operators.slicing import MAX_SLICE_ROWS, SLICE, slice_count, with_slices
from tallyframe.storage import materialize

# Maximum number of requested positions to collect, so that slices containing none can be pruned before sorting.
MAX_LISTED_POSITIONS = 4_096
# Up to this size, sorting a group in a single task is faster than slicing it.
SMALL_GROUP_ROWS = 50_000

Totals = Mapping[str, float]


class GroupSizes(NamedTuple):
    """Group size statistics for a DataFrame."""

    n_groups: int
    n_rows: int
    largest: int


def compute_group_sizes(df: DataFrame, by: Sequence[str]) -> GroupSizes:
    """Return the group count, the total row count and the size of the largest group."""
    sizes = df.groupBy(*by).agg(count("*").alias("_size"))
    n_groups, n_rows, max_size = sizes.agg(
        count("*"), total("_size"), F.max("_size")
    ).first()
    return GroupSizes(n_groups, n_rows, max_size or 0)


def _cumulative_window(
    partition_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


class _SliceTotals:
    """A range-sliced DataFrame with per-slice sums of each weight. Collects one row per slice to the driver."""

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[ColumnOrName],
        weights: Mapping[str, ColumnOrName],
        n_rows: int,
    ):
        self._sliced = with_slices(df, order, n_rows)
        self._within_slice = {
            name: F.sum(weight).over(_cumulative_window([SLICE], order))
            for name, weight in weights.items()
        }
        sums = self._sliced.groupBy(SLICE).agg(
            *(F.sum(weight).alias(name) for name, weight in weights.items())
        )
        self._sum_types = sums.drop(SLICE).schema
        self._sums = sorted(sums.collect()) if slice_count(df, n_rows) > 1 else []

    def running(self, wanted: Callable[[Totals, Totals], bool] | None) -> DataFrame:
        if not self._sums:
            return self._sliced.withColumns(self._within_slice).drop(SLICE)
        offsets = [None] * (self._sums[-1][SLICE] + 1)
        start_totals = dict.fromkeys(self._within_slice, 0)
        for row in self._sums:
            end_totals = {name: start_totals[name] + row[name] for name in start_totals}
            offsets[row[SLICE]] = (
                start_totals
                if wanted is None or wanted(start_totals, end_totals)
                else None
            )
            start_totals = end_totals
        offset = get(nested_literal(offsets, ArrayType(self._sum_types)), col(SLICE))
        pruned = self._sliced.filter(offset.isNotNull()) if wanted else self._sliced
        return pruned.withColumns(
            {name: offset[name] + cumsum for name, cumsum in self._within_slice.items()}
        ).drop(SLICE)


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    weights: Mapping[str, ColumnOrName],
    *,
    n_rows: int | None = None,
    wanted: Callable[[Totals, Totals], bool] | None = None,
) -> DataFrame:
    """Add a running total, including the current row, under each name in `weights`. Weights must be non-null.

    Each slice computes its own cumulative sum, offset by the total of the preceding slices. Callers that need
    only a few rows can pass a predicate `wanted(start, end)`, which receives the running totals just before
    and at the end of each slice. Slices that fail the predicate are pruned before the shuffle.
    """
    return _SliceTotals(
        df, order, weights, df.count() if n_rows is None else n_rows
    ).running(wanted)


def with_group_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    weights: Mapping[str, ColumnOrName],
    sizes: GroupSizes,
    wanted: (
        Callable[[Mapping[str, Column], Mapping[str, Column]], Column] | None
    ) = None,
) -> DataFrame:
    """Add running totals within each group, plus each weight's group total as `<name>_total`.

    Groups are sliced if any is too large for one task, or is large and exceeds the average rows per task.
    `wanted` can then prune slices as in `with_running_totals`, but returns a Column expression, which may
    reference the group totals.
    """
    rows_per_task = sizes.n_rows // df.sparkSession.sparkContext.defaultParallelism
    if sizes.largest <= min(max(rows_per_task, SMALL_GROUP_ROWS), MAX_SLICE_ROWS):
        return df.withColumns(_group_total_columns(by, order, weights))

    sliced = with_slices(df, order, sizes.n_rows)
    keys = [*by, SLICE]
    subtotal_cols = {name: f"_own_{name}" for name in weights}
    sums = sliced.groupBy(*keys).agg(
        *(F.sum(weight).alias(subtotal_cols[name]) for name, weight in weights.items())
    )
    slice_totals = sums.withColumns(_group_total_columns(by, [SLICE], subtotal_cols))
    start_totals = {name: col(name) - col(subtotal_cols[name]) for name in weights}
    if wanted:
        slice_totals = slice_totals.filter(
            wanted(start_totals, {name: col(name) for name in weights})
        )
    offsets = slice_totals.withColumns(start_totals).drop(*subtotal_cols.values())
    max_offset_rows = min(sizes.n_rows, sizes.n_groups * slice_count(df, sizes.n_rows))
    if wanted and max_offset_rows > MAX_BROADCAST_ROWS:
        offsets = materialize(offsets)
        max_offset_rows = offsets.count()
    cumsums = {
        name: col(name) + F.sum(weight).over(_cumulative_window(keys, order))
        for name, weight in weights.items()
    }
    return (
        null_safe_join(sliced, broadcast_if_small(offsets, max_offset_rows), keys)
        .withColumns(cumsums)
        .drop(SLICE)
    )


def _group_total_columns(
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    weights: Mapping[str, ColumnOrName],
) -> dict[str, Column]:
    columns = {}
    for name, weight in weights.items():
        columns[name] = F.sum(weight).over(_cumulative_window(by, order))
        columns[f"{name}_total"] = F.sum(weight).over(Window.partitionBy(*by))
    return columns


def with_row_numbers(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str = "row_no",
    *,
    first: int = 1,
    n_rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at `first`."""
    numbered = with_running_totals(df, order, {name: lit(1)}, n_rows=n_rows)
    return numbered.withColumn(name, col(name) + (first - 1))


class RowIndex:
    """A positional index over rows ordered by a unique key. Counts are computed once, so each lookup is one scan."""

    def __init__(self, rows: DataFrame, key: str):
        self.rows = rows
        self.key = key
        self.n_rows = rows.count()
        self._slices = _SliceTotals(rows, [key], {"row_no": lit(1)}, self.n_rows)

    def rows_at(self, positions: DataFrame, n_positions: int) -> DataFrame:
        """Join `positions`, which has at most `n_positions` rows, to the indexed rows on the one-based `row_no`."""
        contains_position = None
        if n_positions <= MAX_LISTED_POSITIONS:
            row_numbers = sorted(
                row.row_no for row in positions.select("row_no").collect()
            )

            def contains_position(start: Totals, end: Totals) -> bool:
                return bisect_right(row_numbers, start["row_no"]) < bisect_right(
                    row_numbers, end["row_no"]
                )

        return self._slices.running(contains_position).join(
            broadcast_if_small(positions, n_positions), "row_no"
        )


def top_n(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, name: str = "row_no"
) -> DataFrame:
    """Return the first `n` rows, numbered from 1. Here `order` may include sort expressions such as `desc`."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[ColumnOrName], order: Sequence[ColumnOrName], n: int = 1
) -> DataFrame:
    """Return the first `n` rows of each group in the given order.

    Spark applies the limit in every task before the shuffle, so skewed groups are reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def levels_by_first_appearance(df: DataFrame, column: str, key: str) -> DataFrame:
    """Return each distinct non-null value as `level`, with `first_key`, count `n`, `level_no` and `previous_level`."""
    levels = materialize(
        df.filter(isnotnull(column))
        .groupBy(col(column).alias("level"))
        .agg(F.min(key).alias("first_key"), count("*").alias("n"))
    )
    n_levels = levels.count()
    numbered = with_row_numbers(levels, ["first_key"], "level_no", n_rows=n_levels)
    previous = numbered.select(
        (col("level_no") + 1).alias("level_no"), col("level").alias("previous_level")
    )
    return numbered.join(broadcast_if_small(previous, n_levels), "level_no", "left")
