"""Batch scoring and evaluation of the current fixed-weight price model."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.metrics import (
    accuracy,
    classification_metrics,
    confusion_counts,
)
from tallyframe.models.linear import LinearClassifier
from tallyframe.plans.phones.specifications import (
    FEATURES,
    parse_labelled_points,
    phone_labelled_points,
)
from tallyframe.sources.tables import PHONE_TEST_LINES

# Weights are in feature order. Rounding prevents floating-point error from flipping predictions at a zero margin.
PRICE_MODEL = LinearClassifier(
    FEATURES,
    weights=(0.0002, 0.02, 0.03, 0.01, -0.03, -0.01, 0.05, 0.02, 0.0005, 0.0003),
    decimals=9,
)


def phone_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid test line with the price model and return its label, margin and prediction."""
    points = parse_labelled_points(PHONE_TEST_LINES.read(spark, data_dir))
    return PRICE_MODEL.transform(points).select(
        "line_id", "label", "margin", "predicted"
    )


def phone_confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price model's confusion counts, precision, recall, F1 and accuracy per dataset (train and test)."""
    metrics = classification_metrics()
    return (
        PRICE_MODEL.transform(phone_labelled_points(spark, data_dir))
        .groupBy("dataset")
        .agg(
            *confusion_counts("label", "predicted"),
            accuracy("label", "predicted").alias("accuracy")
        )
        .withColumns(metrics)
        .select("dataset", "tp", "tn", "fp", "fn", *metrics, "accuracy")
    )
