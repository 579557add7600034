"""Range-partition a table into slices so that order-dependent operations can run in parallel.

An unpartitioned window, or one over a hot key, sorts its rows in a single task. To avoid this, slice boundaries
are taken from a small sample, and each row is assigned to a slice by binary search. The boundaries are literals
in the query plan, so slice assignment is stable across passes and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from tallyframe.functions.columns import ColumnOrName, as_column, nested_literal
from tallyframe.operators.reshaping import with_columns_no_pushdown

SLICE = "_slice"

MIN_SLICE_ROWS = 1_000
MAX_SLICE_ROWS = 1_000_000
MAX_SLICES = 65_536
SLICES_PER_CORE = 32
# Oversample to limit skew: with one sampled row per boundary, the largest slice would be several times the mean.
SAMPLED_ROWS_PER_BOUNDARY = 16
# Each boundary adds planning time, so exceed this many slices only when the row count requires it.
MAX_SLICES_FOR_BALANCE = 4_096


def with_search_position(
    df: DataFrame, name: str, sorted_array: Column, length: int, key: Column
) -> DataFrame:
    """Add column `name` with the number of entries <= `key` in a sorted literal array, or 0 for a null key.

    The binary search is unrolled into one projection per iteration, which keeps it in generated code.
    """
    search_df = df.withColumns(
        {"_entries": sorted_array, "_sought": key, "_passed": lit(0)}
    )
    for bit in reversed(range(length.bit_length())):
        step = 1 << bit
        position_expr = (
            f"_passed + IF(get(_entries, _passed + {step - 1}) <= _sought, {step}, 0)"
        )
        search_df = search_df.withColumn("_passed", expr(position_expr))
    return with_columns_no_pushdown(search_df, {name: F.col("_passed")}).drop(
        "_entries", "_sought", "_passed"
    )


def slice_count(df: DataFrame, n_rows: int) -> int:
    """Choose a slice count that uses all cores and keeps slices small, yet large enough to justify a sort."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    target_slices = max(
        min(n_cores * SLICES_PER_CORE, MAX_SLICES_FOR_BALANCE), n_rows // MAX_SLICE_ROWS
    )
    return max(1, min(target_slices, n_rows // MIN_SLICE_ROWS, MAX_SLICES))


def with_slices(df: DataFrame, order: Sequence[ColumnOrName], n_rows: int) -> DataFrame:
    """Add the column `SLICE`, a slice ID below `slice_count` that is non-decreasing in ascending `order`.

    Tied rows share a slice, so end `order` with a unique key to avoid skew when a value may be frequent.
    """
    n_bounds = slice_count(df, n_rows) - 1
    if n_bounds == 0:
        return df.withColumn(SLICE, lit(0))
    columns = [as_column(col) for col in order]
    key = (
        columns[0]
        if len(columns) == 1
        else struct(*(col.alias(f"part{i}") for i, col in enumerate(columns)))
    )
    sampled = df.select(key.alias("cut")).sample(
        min(SAMPLED_ROWS_PER_BOUNDARY * (n_bounds + 1) / n_rows, 1.0), seed=0
    )
    sorted_sample = sampled.agg(sort_array(collect_list("cut")).alias("drawn"))
    step = ceil(size("drawn") / (n_bounds + 1))
    bounds_df = sorted_sample.select(
        F.filter("drawn", lambda _, i: (i > 0) & (i % step == 0)).alias("cuts")
    )
    bounds = bounds_df.first().asDict(recursive=True)["cuts"]
    return with_search_position(
        df,
        SLICE,
        nested_literal(bounds, ArrayType(sampled.schema["cut"].dataType)),
        len(bounds),
        key,
    )
