"""Sampling designs for the districts and surveys that report stunting."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyframe.functions.numbers import is_finite
from tallyframe.operators.ordering import RowIndex
from tallyframe.operators.quantiles import Distribution, QuantileRule
from tallyframe.operators.reshaping import union_with_tag
from tallyframe.operators.sampling import sample_with_replacement, systematic_sample
from tallyframe.operators.stratified import proportional_allocation, stratified_sample
from tallyframe.operators.unequal_sampling import (
    unequal_systematic_sample,
    with_inclusion_probabilities,
)
from tallyframe.plans import DEFAULT_SEED
from tallyframe.plans.nutrition.measures import has_country_code, has_income_group
from tallyframe.session import run_concurrently
from tallyframe.sources.reports import Report
from tallyframe.sources.tables import DISTRICT_RATES, NUTRITION_SURVEYS

# Sample size for comparing designs, and sampling fraction for the large samples.
DISTRICT_SAMPLE_SIZE = 20
LARGE_SAMPLE_FRACTION = Fraction(1, 10)


def load_district_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sampling frame: districts with a finite stunting rate, and only the columns the designs need."""
    districts = DISTRICT_RATES.read(spark, data_dir).filter(is_finite("stunting"))
    return districts.select("district_id", "income_class", "stunting")


def build_district_index(spark: SparkSession, data_dir: str) -> RowIndex:
    """Build a row index over the district sampling frame, in file order."""
    return RowIndex(load_district_frame(spark, data_dir), "district_id")


def _sample_weighted_by_income(districts: DataFrame, seed: int) -> DataFrame:
    sampling_frame = districts.filter(has_income_group())
    return unequal_systematic_sample(
        sampling_frame, "district_id", "income_class", DISTRICT_SAMPLE_SIZE, seed
    )


def _sample_stratified_by_income(districts: DataFrame, seed: int) -> DataFrame:
    sampling_frame = districts.filter(has_income_group())
    allocation = proportional_allocation(
        sampling_frame, "income_class", DISTRICT_SAMPLE_SIZE
    )
    return stratified_sample(
        sampling_frame, "district_id", "income_class", allocation, seed
    )


def _load_survey_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    surveys = NUTRITION_SURVEYS.read(spark, data_dir).filter(
        has_country_code() & is_finite("stunting")
    )
    return surveys.select("survey_id", "iso", "stunting")


def district_sample_with_replacement(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The districts hit by 20 equally likely draws with replacement, and how often each was hit."""
    sample = sample_with_replacement(
        build_district_index(spark, data_dir), DISTRICT_SAMPLE_SIZE, seed
    )
    return sample.select(
        "district_id", "stunting", "n_frame", col("n_draws").cast("int")
    )


def district_systematic_sample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to 20 districts at a fixed interval in file order, from a random start."""
    sample = systematic_sample(
        build_district_index(spark, data_dir), DISTRICT_SAMPLE_SIZE, seed
    )
    return sample.select("district_id", "row_no", "stunting", "step_size", "start_no")


def district_unequal_probability_sample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a systematic sample of 20 districts with probability proportional to the income class code.

    The low-income class has code 0, so its districts are never sampled.
    """
    return _sample_weighted_by_income(load_district_frame(spark, data_dir), seed)


def district_stratified_sample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample 20 districts, stratified by income class with proportional allocation."""
    return _sample_stratified_by_income(load_district_frame(spark, data_dir), seed)


def district_inclusion_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's inclusion probability for a 10% sample, proportional to its child population."""
    districts = DISTRICT_RATES.read(spark, data_dir).select("district_id", "population")
    sampling_frame = districts.filter(
        is_finite("population") & (col("population") >= 0)
    )
    return with_inclusion_probabilities(
        sampling_frame, "population", LARGE_SAMPLE_FRACTION
    )


def country_sample_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's sample size for a proportionally allocated 10% sample of the surveys."""
    return proportional_allocation(
        _load_survey_frame(spark, data_dir), "iso", LARGE_SAMPLE_FRACTION
    )


def survey_stratified_sample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly 10% of the surveys, stratified by country according to `country_sample_allocation`."""
    allocation = country_sample_allocation(spark, data_dir)
    sample = stratified_sample(
        _load_survey_frame(spark, data_dir), "survey_id", "iso", allocation, seed
    )
    return sample.select("survey_id", "iso", "stunting", "inclusion_prob")


def _sample_all_designs(index: RowIndex, seed: int) -> DataFrame:
    designs = {
        "simple": partial(sample_with_replacement, index, DISTRICT_SAMPLE_SIZE, seed),
        "systematic": partial(systematic_sample, index, DISTRICT_SAMPLE_SIZE, seed),
        "unequal": partial(_sample_weighted_by_income, index.rows, seed),
        "stratified": partial(_sample_stratified_by_income, index.rows, seed),
    }
    samples = run_concurrently(index.rows.sparkSession, designs)
    return union_with_tag(
        {
            name: sample.select("district_id", "stunting")
            for name, sample in samples.items()
        },
        "design",
    )


def sampling_design_samples(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the union of the samples from all four designs, with each sampled district's stunting rate."""
    return _sample_all_designs(build_district_index(spark, data_dir), seed)


def compare_designs(index: RowIndex, report: Report, seed: int) -> DataFrame:
    """Write the four samples to `design_samples` and return five-number summaries for them and the population."""
    samples = report.write("design_samples", _sample_all_designs(index, seed))
    population = index.rows.withColumn("design", lit("population")).select(
        samples.columns
    )
    return Distribution(
        samples.unionByName(population), "stunting", ["design"]
    ).five_numbers(QuantileRule.HAZEN)


def sampling_design_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute five-number summaries of stunting to compare each design's sample with the population."""
    return compare_designs(
        build_district_index(spark, data_dir),
        Report(spark, "sampling-designs", output_dir),
        seed,
    )
