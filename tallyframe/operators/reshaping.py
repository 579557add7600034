"""DataFrame reshaping operations that require no shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyframe.functions.numbers import finite_or_null


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown to avoid re-evaluating expensive expressions.

    Catalyst pushes a filter below a projection by inlining the expressions, once per reference. It does not
    do so for a generator's output, so the new columns are passed through a single-row generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null, since aggregate functions only skip nulls."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def melt(
    df: DataFrame,
    measures: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "measure",
) -> DataFrame:
    """Unpivot measures to long format: the `keep` columns, the measure name and its `value` (null if not finite)."""
    return df.unpivot(list(keep), list(measures), name, "value").withColumn(
        "value", finite_or_null("value")
    )


def melt_pairs(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and measure pair `measure_x` < `measure_y`, with values `x` and `y`."""
    pairs = [
        struct(
            lit(a).alias("measure_x"),
            lit(b).alias("measure_y"),
            col(a).alias("x"),
            col(b).alias("y"),
        )
        for a, b in combinations(sorted(measures), 2)
    ]
    return nullify_non_finite(df, measures).select(*keep, inline(array(*pairs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union the DataFrames, adding a leading `tag` column that identifies each row's source."""
    return union_all(df.select(lit(name).alias(tag), "*") for name, df in dfs.items())
