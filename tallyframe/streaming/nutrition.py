"""Streaming yearly means of malnutrition survey measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, when

from tallyframe.operators.describing import merge_totals
from tallyframe.operators.reshaping import melt
from tallyframe.plans.nutrition.measures import TREND_MEASURES
from tallyframe.streaming.folding import SUMMARY, fold_stream


def track_yearly_means(surveys: DataFrame, folder: str) -> DataFrame:
    """Track the survey count, non-null value count, `mean` and `strict_mean` by year and measure.

    `strict_mean` is null if any survey for the year is missing the measure, so a late-arriving survey can
    reset it to null even decades later.
    """
    group_cols = ["ref_year", "measure"]
    agg_exprs = (
        count("*").alias("n_surveys"),
        count("value").alias("n_values"),
        F.sum("value").alias("sum_values"),
    )
    mean = try_divide("sum_values", "n_values")
    mean_exprs = {
        "mean": mean,
        "strict_mean": when(col("n_values") == col("n_surveys"), mean),
    }

    def update_summary(
        batch_df: DataFrame, summary_df: DataFrame | None
    ) -> dict[str, DataFrame]:
        totals_df = (
            melt(batch_df, TREND_MEASURES, keep=["ref_year"])
            .groupBy(*group_cols)
            .agg(*agg_exprs)
        )
        return {
            SUMMARY: merge_totals(summary_df, totals_df, group_cols).withColumns(
                mean_exprs
            )
        }

    valid_df = surveys.filter(isnotnull("ref_year")).select("ref_year", *TREND_MEASURES)
    return fold_stream(valid_df, folder, update_summary).drop("sum_values")
