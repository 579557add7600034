"""Distributions and correlations of the nutrition measures, overall and by group."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, isnotnull, lit

from tallyframe.functions.categories import ordinal_label, recode
from tallyframe.functions.numbers import format_fixed_point
from tallyframe.operators.density import kernel_density
from tallyframe.operators.describing import (
    correlation_matrix,
    density_histogram,
    profile_columns,
    histogram_2d,
)
from tallyframe.operators.quantiles import (
    Distribution,
    QuantileRule,
    approximate_five_numbers,
)
from tallyframe.operators.reshaping import melt, melt_pairs
from tallyframe.plans.nutrition.measures import (
    CHART_LIMITS,
    INCOME_GROUPS,
    MEASURES,
    UNDERNUTRITION_MEASURES,
    has_income_group,
)
from tallyframe.sources.tables import DISTRICT_RATES, NUTRITION_SURVEYS

BOX_COLUMNS = ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")
SCATTER_BIN_WIDTHS = (2.0, 2.0)
QUARTILE_RANK_ERROR = 0.005


def measure_mean_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's mean and standard deviation across districts, with a formatted chart legend."""
    legend = concat(
        lit("Mean = "),
        format_fixed_point("mean", 2),
        lit(" SD = "),
        format_fixed_point("sd", 2),
    )
    return profile_columns(DISTRICT_RATES.read(spark, data_dir), MEASURES).select(
        col("column_name").alias("measure"), "n", "mean", "sd", legend.alias("legend")
    )


def load_rate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count districts by `measure`, `income_class` and `value` as input for box plots, histograms and densities."""
    rates = _load_rates(spark, data_dir, MEASURES).dropna(subset="value")
    return rates.groupBy("measure", "income_class", "value").agg(
        count("*").alias("n_districts")
    )


def _load_rates(
    spark: SparkSession, data_dir: str, measures: Iterable[str]
) -> DataFrame:
    """Load one row per district and measure, including the columns returned by `load_rate_counts`."""
    rates = melt(
        DISTRICT_RATES.read(spark, data_dir),
        list(measures),
        keep=["district_id", "income_class"],
    )
    return rates.withColumn("n_districts", lit(1))


def _distribution_by_income_group(rates: DataFrame) -> Distribution:
    filtered_rates = rates.filter(
        has_income_group() & col("measure").isin(*UNDERNUTRITION_MEASURES)
    )
    return Distribution(
        filtered_rates, "value", ["measure", "income_class"], "n_districts"
    )


def income_boxes(rates: DataFrame) -> DataFrame:
    """Compute `income_box_stats` from the output of `load_rate_counts`."""
    income_group = ordinal_label("income_class", INCOME_GROUPS).alias("income_group")
    return (
        _distribution_by_income_group(rates)
        .box_stats(QuantileRule.HAZEN)
        .select("measure", "income_class", income_group, *BOX_COLUMNS)
        .orderBy("measure", "income_class")
    )


def income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics by undernutrition measure and income group, from lowest to highest income."""
    return income_boxes(_load_rates(spark, data_dir, UNDERNUTRITION_MEASURES))


def income_outlier_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return districts with a rate outside the box plot fences for that measure and income group."""
    outliers = _distribution_by_income_group(
        _load_rates(spark, data_dir, UNDERNUTRITION_MEASURES)
    ).outliers(QuantileRule.HAZEN)
    return outliers.select(
        "district_id", "measure", "income_class", col("value").alias("rate"), "side"
    )


def country_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of surveys by country and measure. Country names are not normalised."""
    surveys = NUTRITION_SURVEYS.read(spark, data_dir).filter(isnotnull("country"))
    distribution = Distribution(
        melt(surveys, MEASURES, keep=["country"]), "value", ["country", "measure"]
    )
    return distribution.box_stats(QuantileRule.HAZEN).select(
        "country", "measure", *BOX_COLUMNS
    )


def survey_approximate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles by year using a single-pass sketch with at most 0.5% rank error."""
    surveys = NUTRITION_SURVEYS.read(spark, data_dir).filter(isnotnull("ref_year"))
    return approximate_five_numbers(
        surveys, MEASURES, ["ref_year"], QUARTILE_RANK_ERROR
    )


def _filter_chart_rates(rates: DataFrame) -> DataFrame:
    is_charted = col("measure").isin(*CHART_LIMITS)
    return rates.filter(
        is_charted & col("value").between(0.0, recode("measure", CHART_LIMITS))
    )


def histograms(rates: DataFrame) -> DataFrame:
    """Compute `measure_histograms` from the output of `load_rate_counts`."""
    options = {"frequency": "n_districts", "n_groups": len(CHART_LIMITS)}
    bins = density_histogram(
        _filter_chart_rates(rates), "value", width=1.0, by=["measure"], **options
    )
    return bins.withColumn("bin_center", col("bin_center").cast("int"))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the charted measures with a bin width of one percentage point."""
    return histograms(_load_rates(spark, data_dir, CHART_LIMITS))


def density_curves(rates: DataFrame) -> DataFrame:
    """Compute `measure_density_curves` from the output of `load_rate_counts`."""
    distribution = Distribution(
        _filter_chart_rates(rates), "value", ["measure"], "n_districts"
    )
    return kernel_density(
        distribution, low=lit(0.0), high=recode("measure", CHART_LIMITS)
    )


def measure_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates for the histograms at 512 points from 0 to each measure's chart limit."""
    return density_curves(_load_rates(spark, data_dir, CHART_LIMITS))


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between survey measures within each income class."""
    surveys = NUTRITION_SURVEYS.read(spark, data_dir).filter(has_income_group())
    matrix = correlation_matrix(surveys, MEASURES, by=["income_class"])
    return matrix.withColumnsRenamed(
        {"measure_x": "measure_a", "measure_y": "measure_b"}
    )


def district_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures across all districts, one per scatter matrix panel."""
    return correlation_matrix(DISTRICT_RATES.read(spark, data_dir), MEASURES)


def measure_scatter_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the district scatter matrix as 2D histograms with square bins two percentage points wide."""
    pairs = melt_pairs(DISTRICT_RATES.read(spark, data_dir), MEASURES)
    return histogram_2d(
        pairs,
        "x",
        "y",
        SCATTER_BIN_WIDTHS,
        ["measure_x", "measure_y"],
        len(MEASURES) ** 2,
    )
