"""Column profiles, frequency tables, 1D and 2D histograms, and correlations. Each scans its input once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    regr_count,
    stddev_samp,
    struct,
)

from tallyframe.functions.aggregates import pearson, row_count, strict_mean
from tallyframe.functions.numbers import is_finite, round_down_to
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.reshaping import nullify_non_finite, melt_pairs
from tallyframe.storage import materialize


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per numeric column, even if the input is empty.

    Each row has `ordinal`, `column_name` and the input's `n_rows`, plus `n`, `mean`, the sample standard
    deviation `sd`, `min_value` and `max_value`, computed over the column's finite values.
    """
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("sd"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in columns
    ]
    return (
        nullify_non_finite(df, columns)
        .agg(count("*").alias("n_rows"), array(*summaries).alias("summaries"))
        .select("n_rows", posexplode("summaries").alias("ordinal", "summary"))
        .select("ordinal", "n_rows", "summary.*")
    )


def group_means(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], *, skip_missing: bool
) -> DataFrame:
    """Return `n_rows` and one `mean_<measure>` column per measure for each group.

    Unless `skip_missing` is set, a group's mean is null if any value of that measure is missing.
    """
    mean_fn = avg if skip_missing else strict_mean
    means = (mean_fn(name).alias(f"mean_{name}") for name in measures)
    return (
        nullify_non_finite(df, measures)
        .groupBy(*by)
        .agg(count("*").alias("n_rows"), *means)
    )


def merge_totals(
    existing_df: DataFrame | None, new_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge two DataFrames of counts and sums, summing rows with matching keys and keeping unmatched rows."""
    if existing_df is None:
        return new_df
    sums = (F.sum(name).alias(name) for name in new_df.columns if name not in keys)
    return (
        existing_df.select(new_df.columns).unionByName(new_df).groupBy(*keys).agg(*sums)
    )


def with_shares(
    counts: DataFrame,
    by: Sequence[str] = (),
    name: str = "share",
    n_groups: int | None = None,
) -> DataFrame:
    """Add each count `n` as a fraction of its group's total, without shuffling a whole group to one task.

    Pass an upper bound as `n_groups` to avoid materializing the counts and counting their groups.
    """
    if not by:
        return counts.withColumn(name, col("n") / counts.agg(F.sum("n")).scalar())
    counts = counts if n_groups else materialize(counts)
    totals = counts.groupBy(*by).agg(F.sum("n").alias("_total"))
    with_totals = join_lookup(counts, totals, by, n_groups or totals.count())
    return with_totals.withColumn(name, col("n") / col("_total")).drop("_total")


def frequency_tables(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return the count `n` and `share` of the variable's total for each `variable` and non-null `category`."""
    categories = df.unpivot([], list(variables), "variable", "category").filter(
        isnotnull("category")
    )
    counts = categories.groupBy("variable", "category").agg(count("*").alias("n"))
    return with_shares(counts, ["variable"], n_groups=len(variables))


def density_histogram(
    df: DataFrame,
    value: str,
    width: float,
    by: Sequence[str] = (),
    *,
    frequency: str | None = None,
    n_groups: int | None = None,
) -> DataFrame:
    """Return `bin_center`, `n` and `density` for each group and non-empty bin.

    Densities integrate to 1 within each group. Bins are centred on multiples of `width` and closed on the right.
    """
    center = 0.0 - round_down_to(width / 2 - col(value), width)
    counts = (
        df.filter(is_finite(value))
        .groupBy(*by, center.alias("bin_center"))
        .agg(row_count(frequency).alias("n"))
    )
    return with_shares(counts, by, "density", n_groups).withColumn(
        "density", col("density") / width
    )


def histogram_2d(
    df: DataFrame,
    x: str,
    y: str,
    widths: tuple[float, float],
    by: Sequence[str] = (),
    n_groups: int | None = None,
) -> DataFrame:
    """Bin points for a scalable scatter plot, returning `x_low`, `y_low`, `n` and `share` per non-empty bin."""
    lower_edges = round_down_to(x, widths[0]).alias("x_low"), round_down_to(
        y, widths[1]
    ).alias("y_low")
    counts = (
        df.filter(is_finite(x) & is_finite(y))
        .groupBy(*by, *lower_edges)
        .agg(count("*").alias("n"))
    )
    return with_shares(counts, by, n_groups=n_groups)


def correlation(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count `n` and Pearson's `r` per group, using only rows where both values are finite."""
    return (
        nullify_non_finite(df, [x, y])
        .groupBy(*by)
        .agg(regr_count(y, x).alias("n"), pearson(x, y).alias("r"))
    )


def correlation_matrix(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `correlation` for every pair `measure_x` < `measure_y`, using pairwise complete observations."""
    return correlation(
        melt_pairs(df, measures, by), "x", "y", [*by, "measure_x", "measure_y"]
    )
