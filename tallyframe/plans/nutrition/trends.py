"""Yearly trends in stunting, wasting and underweight."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, isnotnull, lag, try_divide

from tallyframe.operators.describing import group_means
from tallyframe.operators.reshaping import melt
from tallyframe.plans.nutrition.measures import (
    REPORT_YEARS,
    TREND_MEASURES,
    has_country_code,
)
from tallyframe.sources.tables import NUTRITION_SURVEYS


def _read_dated_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    return NUTRITION_SURVEYS.read(spark, data_dir).filter(isnotnull("ref_year"))


def _yearly_trends(surveys: DataFrame, *, skip_missing: bool) -> DataFrame:
    return (
        group_means(surveys, ["ref_year"], TREND_MEASURES, skip_missing=skip_missing)
        .dropna(how="all", subset=[f"mean_{measure}" for measure in TREND_MEASURES])
        .withColumnRenamed("n_rows", "n_surveys")
        .withColumn("in_report", col("ref_year").isin(*REPORT_YEARS))
    )


def yearly_trends_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trend measure's yearly mean, or null if any survey that year is missing the measure."""
    return _yearly_trends(_read_dated_surveys(spark, data_dir), skip_missing=False)


def yearly_trends_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trend measure's yearly mean, ignoring missing values to avoid gaps in the series."""
    return _yearly_trends(_read_dated_surveys(spark, data_dir), skip_missing=True)


def country_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly means by country and measure, with the previous surveyed year's mean and the growth factor."""
    surveys = _read_dated_surveys(spark, data_dir).filter(has_country_code())
    window = Window.partitionBy("iso", "measure").orderBy("ref_year")
    return (
        melt(surveys, TREND_MEASURES, keep=["iso", "ref_year"])
        .filter(isnotnull("value"))
        .groupBy("iso", "measure", "ref_year")
        .agg(count("*").alias("n"), avg("value").alias("mean"))
        .withColumns(
            {
                "previous_year": lag("ref_year").over(window),
                "previous_mean": lag("mean").over(window),
            }
        )
        .withColumn("growth_factor", try_divide("mean", "previous_mean"))
    )
