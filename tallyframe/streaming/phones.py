"""Streaming inference on phone specification lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from tallyframe.functions.metrics import classification_metrics, confusion_counts
from tallyframe.models.linear import LinearClassifier
from tallyframe.operators.describing import merge_totals
from tallyframe.plans.phones.scoring import PRICE_MODEL
from tallyframe.plans.phones.specifications import parse_specifications
from tallyframe.sources.lines import LINE, is_valid
from tallyframe.streaming.folding import SUMMARY, fold_stream


def score_arriving_lines(
    lines: DataFrame, folder: str, model: LinearClassifier = PRICE_MODEL
) -> DataFrame:
    """Score incoming lines and return one row with the cumulative invalid count, confusion matrix and metrics.

    Valid lines are appended to the `predictions` table and invalid lines to `quarantine`.
    """
    valid = is_valid()
    agg_exprs = count_if(~valid).alias("n_invalid"), *confusion_counts(
        "label", when(valid, col("predicted"))
    )
    metric_exprs = classification_metrics()

    def update_tables(
        batch_df: DataFrame, summary_df: DataFrame | None
    ) -> dict[str, DataFrame]:
        return {
            "predictions": batch_df.filter(valid).select(
                "line_id", "label", "margin", "predicted"
            ),
            "quarantine": batch_df.filter(~valid).select("line_id", "verdict", LINE),
            SUMMARY: merge_totals(summary_df, batch_df.agg(*agg_exprs)).withColumns(
                metric_exprs
            ),
        }

    text_if_invalid = when(~valid, col(LINE)).alias(LINE)
    scored_df = model.transform(parse_specifications(lines))
    results_df = scored_df.select(
        "line_id", "verdict", "label", "margin", "predicted", text_if_invalid
    )
    return fold_stream(results_df, folder, update_tables)
