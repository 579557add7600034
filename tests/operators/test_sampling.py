"""Tests for sampling methods and splits: exact sizes, known results, and independence from partitioning."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import ceil, col, count, desc, lit, row_number, when

from tallyframe.functions.randomness import uniform
from tallyframe.operators import sampling, splitting, stratified
from tallyframe.operators.ordering import RowIndex
from tallyframe.operators.unequal_sampling import (
    unequal_systematic_sample,
    with_inclusion_probabilities,
)
from tests.support import assert_same_rows, physical_plan, create_spark_df

THREE_WAY_SPLIT_SIZES = splitting.validation_sizes(Fraction(3, 10))


@pytest.fixture
def population(spark):
    key = col("id") * 2**35 - 7
    stratum = when(col("id") % 3 > 0, col("id") % 41)
    return spark.range(6_000).select(
        key.alias("key"), stratum.alias("stratum"), (col("id") % 7).alias("size")
    )


def stratified_tenth(df, seed):
    allocation = stratified.proportional_allocation(df, "stratum", Fraction(1, 10))
    return stratified.stratified_sample(df, "key", "stratum", allocation, seed)


SAMPLING_METHODS = {
    "simple": lambda df, seed: sampling.simple_sample(df, "key", 50, seed),
    "with replacement": lambda df, seed: sampling.sample_with_replacement(
        RowIndex(df, "key"), 50, seed
    ),
    "systematic": lambda df, seed: sampling.systematic_sample(
        RowIndex(df, "key"), 3, seed
    ),
    "unequal": lambda df, seed: unequal_systematic_sample(df, "key", "size", 3, seed),
    "stratified": stratified_tenth,
    "split": lambda df, seed: splitting.split_exactly(
        df, "key", THREE_WAY_SPLIT_SIZES, seed
    ).rows,
}


@pytest.mark.parametrize("design", SAMPLING_METHODS)
def test_sample_depends_on_seed_but_not_partitioning(population, design):
    sample_fn = SAMPLING_METHODS[design]
    baseline = set(sample_fn(population, 1).collect())
    assert baseline == set(
        sample_fn(
            population.repartition(3, "size").sortWithinPartitions(desc("key")), 1
        ).collect()
    )
    assert baseline != set(sample_fn(population, 2).collect())


@given(st.integers(0, 10**15))
def test_split_sizes_sum_to_total_and_round_holdout_up(n_rows):
    sizes = THREE_WAY_SPLIT_SIZES(n_rows)
    assert (
        sum(sizes.values()) == n_rows and 0 <= sizes["test"] - sizes["validation"] <= 1
    )
    assert (
        sizes["train"]
        == 7 * n_rows // 10
        == splitting.holdout_sizes(Fraction(3, 10))(n_rows)["train"]
    )


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(1, (0, 0, 1)), (3, (2, 0, 1)), (101, (70, 15, 16))]
)
def test_small_input_splits_exactly_without_shuffle(spark, n_rows, sizes):
    split = splitting.split_exactly(
        spark.range(n_rows), "id", THREE_WAY_SPLIT_SIZES, seed=1
    )
    subset_counts = Counter(row.subset for row in split.rows.collect())
    assert (
        tuple(subset_counts[name] for name in split.sizes)
        == tuple(split.sizes.values())
        == sizes
    )
    assert "Exchange" not in physical_plan(split.rows)


def test_split_is_unchanged_when_boundary_search_needs_more_passes(
    population, monkeypatch
):
    expected_df = SAMPLING_METHODS["split"](population, 1)
    monkeypatch.setattr(splitting, "BITS_PER_PASS", 3)
    monkeypatch.setattr(splitting, "MAX_LISTED_KEYS", 30)
    assert_same_rows(SAMPLING_METHODS["split"](population, 1), expected_df)


def test_split_rejects_heavily_duplicated_key(spark):
    with pytest.raises(ValueError, match="unique key"):
        splitting.split_exactly(
            spark.range(30_000).select(lit(1).alias("key")),
            "key",
            THREE_WAY_SPLIT_SIZES,
            seed=1,
        )


def test_large_simple_sample_matches_top_k(population, monkeypatch):
    expected_df = sampling.simple_sample(population, "key", 700, seed=1)
    monkeypatch.setattr(sampling, "MAX_MERGED_ROWS", 0)
    assert_same_rows(
        sampling.simple_sample(population, "key", 700, seed=1), expected_df
    )
    assert sampling.simple_sample(population, "key", 10**9, seed=1).count() == 6_000


def test_sample_with_replacement_is_uniform(spark):
    row_index = RowIndex(spark.range(5), "id")
    counts = [
        row.n_draws
        for row in sampling.sample_with_replacement(row_index, 10_000, seed=1).collect()
    ]
    assert sum(counts) == 10_000 and counts == pytest.approx([2_000] * 5, abs=160)


def test_systematic_sample_returns_only_existing_rows(spark):
    row_index = RowIndex(spark.range(1, 11), "id")
    samples = [
        sampling.systematic_sample(row_index, 4, seed).collect() for seed in range(8)
    ]
    assert {tuple(sorted(row.id for row in rows)) for rows in samples} == {
        (1, 4, 7, 10),
        (2, 5, 8),
        (3, 6, 9),
    }


@pytest.mark.parametrize(
    ("sizes", "n", "expected"),
    [
        ([0, 1, 1, 2, 16], 2, [0, 0.25, 0.25, 0.5, 1]),
        ([1, 1, 4, 40, 400], 4, [0.5, 0.5, 1, 1, 1]),
        ([0, 0, 1e-9, 3], 3, [0, 0, 1, 1]),
    ],
)
def test_inclusion_probabilities_are_capped_and_rescaled(spark, sizes, n, expected):
    df = create_spark_df(spark, key=range(len(sizes)), size=sizes)
    actual = sorted(with_inclusion_probabilities(df, "size", n).collect())
    assert [row.inclusion_prob for row in actual] == pytest.approx(expected)
    sampled_keys = {
        row.key
        for row in unequal_systematic_sample(df, "key", "size", n, seed=1).collect()
    }
    assert len(sampled_keys) == sum(expected)
    assert all(
        (key in sampled_keys) == p for key, p in enumerate(expected) if p in (0, 1)
    )


def test_inclusion_probabilities_reject_negative_or_null_sizes(spark):
    with pytest.raises(ValueError, match="missing or negative in 2 rows"):
        with_inclusion_probabilities(
            create_spark_df(spark, size=[1.0, -1.0, None]), "size", 1
        )


@pytest.mark.parametrize(
    ("sizes", "n", "expected"),
    [([14, 33, 53], 10, [2, 3, 5]), ([5, 5, 5], 2, [1, 1, 0])],
)
def test_allocation_by_largest_remainder(spark, sizes, n, expected):
    df = create_spark_df(
        spark, stratum=[name for name, size in zip("abc", sizes) for _ in range(size)]
    )
    allocation = stratified.proportional_allocation(df, "stratum", n)
    assert [row.n_allocated for row in sorted(allocation.collect())] == expected


def test_allocation_handles_high_cardinality_strata(spark):
    df = spark.range(15_000).select((col("id") % 6_000).alias("stratum"))
    allocation = stratified.proportional_allocation(
        df, "stratum", Fraction(1, 10)
    ).collect()
    assert sorted(
        row.stratum for row in allocation for _ in range(row.n_allocated)
    ) == list(range(1_500))


@pytest.mark.parametrize(
    "band",
    [stratified.BAND_DEVIATIONS, 0.3],
    ids=["usual band", "cut-offs outside the band"],
)
def test_stratified_sample_selects_smallest_random_values_per_stratum(
    population, monkeypatch, band
):
    monkeypatch.setattr(stratified, "BAND_DEVIATIONS", band)
    sizes_df = population.groupBy("stratum").agg(count("*").alias("n_stratum"))
    allocation = sizes_df.withColumn("n_allocated", ceil(col("n_stratum") / 4))
    rank = row_number().over(
        Window.partitionBy("stratum").orderBy(uniform(1, "stratified sample", "key"))
    )
    quota = ceil(count("*").over(Window.partitionBy("stratum")) / 4)
    expected_df = population.withColumn("drawn", rank <= quota).filter("drawn")
    sample_df = stratified.stratified_sample(
        population, "key", "stratum", allocation, seed=1
    )
    assert_same_rows(sample_df.select("key"), expected_df.select("key"))
