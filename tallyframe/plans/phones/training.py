"""Training and evaluation of price classifiers on separate train and test files. Invalid lines are dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from tallyframe.functions.metrics import (
    classification_metrics,
    confusion_counts,
    predicted_class,
)
from tallyframe.models.linear import (
    LinearClassifier,
    fit_hinge_classifier,
    fit_logistic_classifiers,
)
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.plans.phones.specifications import FEATURES, parse_labelled_points
from tallyframe.sources.lines import read_lines
from tallyframe.sources.tables import PHONE_TEST_LINES, PHONE_TRAIN_LINES
from tallyframe.storage import cached, inline_table

# L2 regularisation strengths for each classifier and for the hyperparameter sweep.
LOGISTIC_PENALTY = 0.5
HINGE_PENALTY = 0.2
SWEPT_PENALTIES = (0.005, 0.05, 0.5, 5.0)


def fit_logistic(training: DataFrame, n_train: int) -> LinearClassifier:
    """Fit an L2-regularised logistic regression classifier on labelled points."""
    (fitted,) = fit_logistic_classifiers(
        training, FEATURES, "label", [LOGISTIC_PENALTY]
    ).values()
    return fitted.classifier


def fit_svm(training: DataFrame, n_train: int) -> LinearClassifier:
    """Fit a linear SVM classifier on labelled points."""
    return fit_hinge_classifier(training, FEATURES, "label", HINGE_PENALTY, n_train)


def _train_and_test(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    fit: Callable[[DataFrame, int], LinearClassifier],
) -> DataFrame:
    with cached(parse_labelled_points(read_lines(spark, train_path))) as training:
        n_train = training.count()
        classifier = fit(training, n_train)
    return (
        classifier.transform(parse_labelled_points(read_lines(spark, test_path)))
        .agg(
            lit(list(classifier.weights)).alias("weights"),
            lit(n_train).cast("bigint").alias("n_train"),
            count("*").alias("n_test"),
            *confusion_counts("label", "predicted"),
        )
        .withColumns(classification_metrics())
    )


def evaluate_logistic(
    spark: SparkSession, train_path: str, test_path: str
) -> DataFrame:
    """Train a regularised logistic classifier and return one row of weights, confusion counts and test metrics."""
    return _train_and_test(spark, train_path, test_path, fit_logistic)


def evaluate_svm(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Train a linear SVM classifier and return one row of weights, confusion counts and test metrics."""
    return _train_and_test(spark, train_path, test_path, fit_svm)


def phone_price_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `evaluate_logistic` on the training and test lines in `data_dir`."""
    return evaluate_logistic(
        spark, PHONE_TRAIN_LINES.path(data_dir), PHONE_TEST_LINES.path(data_dir)
    )


def phone_price_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `evaluate_svm` on the training and test lines in `data_dir`."""
    return evaluate_svm(
        spark, PHONE_TRAIN_LINES.path(data_dir), PHONE_TEST_LINES.path(data_dir)
    )


def phone_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic classifier's objective, weights and test F1 at four L2 penalties, scored in one pass."""
    with cached(
        parse_labelled_points(read_lines(spark, PHONE_TRAIN_LINES.path(data_dir)))
    ) as training:
        fits = fit_logistic_classifiers(training, FEATURES, "label", SWEPT_PENALTIES)
    predictions = [
        struct(
            lit(penalty).alias("penalty"),
            predicted_class(fit.classifier.margin(), 0.0).alias("predicted"),
        )
        for penalty, fit in fits.items()
    ]
    f1_scores = (
        parse_labelled_points(PHONE_TEST_LINES.read(spark, data_dir))
        .select("label", inline(array(*predictions)))
        .groupBy("penalty")
        .agg(*confusion_counts("label", "predicted"))
        .select("penalty", classification_metrics()["f1_score"].alias("f1_score"))
    )
    model_rows = [
        (penalty, fit.objective, fit.classifier.weights)
        for penalty, fit in fits.items()
    ]
    models = inline_table(
        spark, model_rows, "penalty double, objective double, weights array<double>"
    )
    return models.join(
        broadcast_if_small(f1_scores, len(fits)), "penalty", "left"
    ).fillna(0.0, "f1_score")
