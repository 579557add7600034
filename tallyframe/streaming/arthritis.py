"""Streaming arthritis prevalence by state and month, handling late and duplicate interviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, trunc, try_divide

from tallyframe.operators.describing import merge_totals
from tallyframe.plans.arthritis.interviews import KEY, LABEL, is_labelled
from tallyframe.streaming.folding import SUMMARY, fold_stream


def track_monthly_shares(interviews: DataFrame, folder: str) -> DataFrame:
    """Track total, labelled and arthritis-positive interview counts and prevalence (`share`) by state and month.

    Duplicates can arrive arbitrarily late, so the state store retains every interview ID. For large streams,
    use the RocksDB state store (as configured by `build_session`) to keep this state off the executor heap.
    """
    group_cols = ["state_code", "month_start"]
    agg_exprs = (
        count("*").alias("n_interviews"),
        count_if(is_labelled()).alias("n_labelled"),
        count_if(col(LABEL) == 1).alias("n_arthritis"),
    )

    def update_summary(
        batch_df: DataFrame, summary_df: DataFrame | None
    ) -> dict[str, DataFrame]:
        totals_df = merge_totals(
            summary_df, batch_df.groupBy(*group_cols).agg(*agg_exprs), group_cols
        )
        return {
            SUMMARY: totals_df.withColumn(
                "share", try_divide("n_arthritis", "n_labelled")
            )
        }

    month_start = trunc(col("interviewed_at").cast("date"), "month").alias(
        "month_start"
    )
    valid_df = interviews.select(KEY, "state_code", month_start, LABEL).dropna(
        subset=group_cols
    )
    return fold_stream(valid_df.dropDuplicates([KEY]), folder, update_summary)
