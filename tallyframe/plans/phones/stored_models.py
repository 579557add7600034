"""Model persistence: train and save the price classifiers in one run, then load them for scoring in another."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tallyframe.functions.metrics import predicted_class
from tallyframe.models.linear import LinearClassifier
from tallyframe.plans.phones.specifications import parse_labelled_points
from tallyframe.plans.phones.training import fit_logistic, fit_svm
from tallyframe.session import run_concurrently
from tallyframe.sources.lines import LINE
from tallyframe.sources.reports import Report
from tallyframe.sources.tables import PHONE_TEST_LINES, PHONE_TRAIN_LINES
from tallyframe.storage import cached, inline_table, write_and_read

FIT_FUNCTIONS = {"logistic": fit_logistic, "svm": fit_svm}
MODEL_SCHEMA = (
    "model string, features array<string>, weights array<double>, n_train bigint"
)


def train_models(lines: DataFrame, model_dir: str) -> DataFrame:
    """Fit both classifiers on the valid lines and save their weights and feature order to a new directory.

    No models are saved if there are no valid lines.
    """
    spark = lines.sparkSession
    with cached(parse_labelled_points(lines.select(LINE))) as training:
        n_train = training.count()
        models = run_concurrently(
            spark,
            {
                name: partial(fit, training, n_train)
                for name, fit in FIT_FUNCTIONS.items()
                if n_train
            },
        )
    model_rows = [
        (name, model.features, model.weights, n_train) for name, model in models.items()
    ]
    return write_and_read(inline_table(spark, model_rows, MODEL_SCHEMA), model_dir)


def score_lines(lines: DataFrame, model_dir: str) -> DataFrame:
    """Score valid lines with every saved model in a single pass, returning labels, margins and predictions."""
    margins = [
        struct(
            lit(name).alias("model"),
            LinearClassifier(features, weights).margin().alias("margin"),
        )
        for name, features, weights, _ in lines.sparkSession.read.schema(MODEL_SCHEMA)
        .parquet(model_dir)
        .collect()
    ]
    margin_rows = inline(
        array(*margins).cast("array<struct<model: string, margin: double>>")
    )
    scored = (
        parse_labelled_points(lines)
        .select("*", margin_rows)
        .withColumn("predicted", predicted_class("margin", 0.0))
    )
    return scored.select(
        "model", *lines.drop(LINE).columns, "label", "margin", "predicted"
    )


def phone_stored_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save both classifiers to `models`, then reload them and write `predictions` for the test lines."""
    report = Report(spark, "phone-models", output_dir)
    model_dir = f"{report.folder}/models"
    train_models(PHONE_TRAIN_LINES.read(spark, data_dir), model_dir)
    return report.write(
        "predictions", score_lines(PHONE_TEST_LINES.read(spark, data_dir), model_dir)
    )
