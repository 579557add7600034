"""Stratified sampling: allocate a sample across strata and draw an exact number of rows from each."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    row_number,
    sqrt,
    when,
)

from tallyframe.functions.aggregates import total
from tallyframe.functions.randomness import uniform
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.ordering import with_row_numbers
from tallyframe.storage import materialize

# Half-width, in standard deviations, of the band of random values expected to contain a stratum's cutoff.
BAND_DEVIATIONS = 6.0


def sample_size(n: int | Fraction, n_rows: int) -> int:
    """Convert `n`, a row count or a sampling fraction, to a sample size, rounded up and capped at `n_rows`."""
    return min(math.ceil(n * n_rows) if isinstance(n, Fraction) else n, n_rows)


def proportional_allocation(
    df: DataFrame, stratum: str, n: int | Fraction
) -> DataFrame:
    """Allocate a sample across strata using the largest remainder method.

    Returns `n_stratum`, `n_base` and `n_allocated` per stratum. `n_base` is the proportional quota rounded down.
    The remaining slots go one each to the strata with the largest remainders, with ties broken by ascending stratum.
    """
    strata = materialize(df.groupBy(stratum).agg(count("*").alias("n_stratum")))
    n_strata, n_rows = strata.agg(count("*"), total("n_stratum")).first()
    n_sample = sample_size(n, n_rows)
    # Cast to decimal because the product of two row counts can overflow 64 bits.
    numerator = f"CAST(n_stratum AS DECIMAL(19, 0)) * {n_sample}"
    quotas = strata.selectExpr(
        "*",
        f"{numerator} DIV {n_rows} AS n_base",
        f"{numerator} % {n_rows} AS remainder",
    )
    n_remaining = lit(n_sample) - quotas.agg(F.sum("n_base")).scalar()
    ranked = with_row_numbers(
        quotas, [-col("remainder").cast("bigint"), stratum], n_rows=n_strata
    )
    n_allocated = col("n_base") + (col("row_no") <= n_remaining).cast("bigint")
    return ranked.select(
        stratum, "n_stratum", "n_base", n_allocated.alias("n_allocated")
    )


def stratified_sample(
    df: DataFrame, key: str, stratum: str, allocation: DataFrame, seed: int
) -> DataFrame:
    """Sample exactly `n_allocated` of each stratum's `n_stratum` rows, adding both columns and `inclusion_prob`.

    `allocation` can come from `proportional_allocation` or specify custom sizes. Each stratum's sample is its
    rows with the smallest random values. As in Meng (2013), the cutoff lies in a narrow band around the sampling
    rate with high probability, so only about sqrt(sample size) rows need sorting. The actual cutoff is located by
    counting the rows below and within the band, so the result is exact even if it falls outside the band.
    """
    quotas = materialize(
        allocation.filter(col("n_allocated") > 0).select(
            stratum, "n_stratum", "n_allocated"
        )
    )
    n_strata = quotas.count()
    quota, zone = col("n_allocated"), col("_zone")
    random_value = uniform(seed, "stratified sample", key)
    deviation = (random_value * col("n_stratum") - quota) / (sqrt(quota) + 1)
    zone_expr = (
        when(deviation < -BAND_DEVIATIONS, 0)
        .when(deviation <= BAND_DEVIATIONS, 1)
        .otherwise(2)
    )

    n_below_band = count_if(zone < 1)
    n_through_band = count_if(zone < 2)
    cutoffs = materialize(
        join_lookup(df, quotas, [stratum], n_strata)
        .withColumn("_zone", zone_expr)
        .groupBy(*quotas.columns)
        .agg(
            when(quota <= n_below_band, 0)
            .when(quota <= n_through_band, 1)
            .otherwise(2)
            .alias("_cut_zone"),
            array(quota, quota - n_below_band, quota - n_through_band).alias(
                "_places_left"
            ),
        )
    )
    zoned = join_lookup(df, cutoffs, [stratum], n_strata).withColumn("_zone", zone_expr)
    accepted = zoned.filter(zone < col("_cut_zone"))
    cutoff_zone_sample = (
        zoned.filter(zone == col("_cut_zone"))
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(stratum).orderBy(random_value, key)),
        )
        .filter(col("_place") <= get("_places_left", zone))
        .drop("_place")
    )
    return accepted.unionByName(cutoff_zone_sample).select(
        *df.columns,
        "n_stratum",
        "n_allocated",
        (quota / col("n_stratum")).alias("inclusion_prob"),
    )
