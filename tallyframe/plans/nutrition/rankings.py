"""Ranking and matching of districts and surveys by stunting rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, lit

from tallyframe.functions.numbers import finite_or_null, is_finite
from tallyframe.operators.nearest import nearest_value_join
from tallyframe.operators.ordering import top_n_per_group, with_running_totals
from tallyframe.plans.nutrition.measures import (
    INCOME_GROUPS,
    has_country_code,
    has_income_group,
)
from tallyframe.sources.tables import DISTRICT_RATES, NUTRITION_SURVEYS


def district_stunting_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all districts by ascending stunting rate and add a running total of the child population.

    Districts without a rate sort last. Missing or negative populations count as zero.
    """
    districts = DISTRICT_RATES.read(spark, data_dir).withColumn(
        "stunting", finite_or_null("stunting")
    )
    sort_keys = [isnull("stunting"), "stunting", "district_id"]
    weights = {
        "row_no": lit(1),
        "running_population": greatest(finite_or_null("population"), lit(0.0)),
    }
    ordered = with_running_totals(districts, sort_keys, weights)
    return ordered.select("district_id", "row_no", "stunting", "running_population")


def country_lowest_stunting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survey with the lowest stunting rate for each country, breaking ties by lowest `survey_id`."""
    surveys = NUTRITION_SURVEYS.read(spark, data_dir).filter(
        has_country_code() & is_finite("stunting")
    )
    lowest = top_n_per_group(surveys, ["iso"], ["stunting", "survey_id"])
    return lowest.select("iso", "survey_id", "ref_year", "stunting")


def district_nearest_poorer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each district to its nearest neighbour by stunting rate in the next lower income class."""
    districts = (
        DISTRICT_RATES.read(spark, data_dir)
        .filter(has_income_group() & is_finite("stunting"))
        .select("district_id", "income_class", "stunting")
    )
    income_class = col("income_class")
    targets = districts.filter(income_class > 0)
    candidates = districts.filter(income_class < len(INCOME_GROUPS) - 1).withColumn(
        "income_class", income_class + 1
    )
    matched = nearest_value_join(
        targets, candidates, "stunting", key="district_id", by=["income_class"]
    )
    return matched.withColumnsRenamed(
        {"match_key": "match_id", "match_value": "match_stunting"}
    )
