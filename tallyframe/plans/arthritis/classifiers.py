"""Six classifiers for predicting arthritis.

Each is fitted on the training interviews using the given features, and adds `predicted` to the interviews in
`others`. None drops rows with missing features. The queries train on the labelled interviews before September
and score all the rest, including unlabelled and undated ones. They return no rows if the training set is empty.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyframe.functions.metrics import predicted_class
from tallyframe.models.count_tables import (
    CategoryCounts,
    fit_naive_bayes,
    fit_one_rule,
    gaussian_log_likelihood_ratios,
)
from tallyframe.models.network import NetworkSettings, train_network
from tallyframe.models.trees import fit_forest, fit_tree
from tallyframe.models.voting import predict_knn
from tallyframe.operators.scaling import Scaler, fit_standard_scaler
from tallyframe.plans import DEFAULT_SEED
from tallyframe.plans.arthritis.interviews import (
    FEATURES,
    KEY,
    LABEL,
    MEASUREMENTS,
    to_categorical,
    to_numeric,
    read_interviews,
)
from tallyframe.storage import inline_table, materialize

# Classifier hyperparameters.
TREE_DEPTH = 7
FOREST_DEPTH = 8
FOREST_TREES = 20
NETWORK = NetworkSettings(
    hidden=(16,), epochs=20, learning_rate=0.08, epochs_per_average=5
)
N_NEIGHBORS = 5
# Sentinel below every valid code and measurement, so that a tree split can isolate missing values.
MISSING_FOR_TREES = -1


class TrainingSet:
    """Training interviews, with statistics for all features that are computed once and shared across classifiers."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @cached_property
    def counts(self) -> CategoryCounts:
        return CategoryCounts.of(to_categorical(self.rows), FEATURES, LABEL)

    @cached_property
    def scaler(self) -> Scaler:
        return fit_standard_scaler(to_numeric(self.rows), FEATURES)


Classifier = Callable[[TrainingSet, DataFrame, Sequence[str], int], DataFrame]


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", predicted_class("probability", 0.5))


def _prepare_tree_features(interviews: DataFrame, features: Sequence[str]) -> DataFrame:
    return to_numeric(interviews, features).fillna(MISSING_FOR_TREES, list(features))


def _standardize(
    train: TrainingSet, others: DataFrame, features: Sequence[str]
) -> list[DataFrame]:
    """Standardise both DataFrames using the training statistics, imputing missing values with the training mean."""
    numeric_dfs = to_numeric(train.rows, features), to_numeric(others, features)
    scaler = Scaler({name: train.scaler.anchors[name] for name in features})
    return [scaler.transform(df).fillna(0.0, list(features)) for df in numeric_dfs]


def naive_bayes(
    train: TrainingSet, others: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Fit categorical naive Bayes and score `others`."""
    model = fit_naive_bayes(train.counts.only(features))
    return _with_prediction(model.transform(to_categorical(others, features)))


def mixed_naive_bayes(
    train: TrainingSet, others: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Fit naive Bayes with categorical survey answers and Gaussian measurements, and score `others`."""
    categorical_features = [name for name in features if name not in MEASUREMENTS]
    gaussian_llrs = gaussian_log_likelihood_ratios(
        train.rows, [name for name in features if name in MEASUREMENTS], LABEL
    )
    return _with_prediction(
        fit_naive_bayes(
            train.counts.only(categorical_features), gaussian_llrs
        ).transform(others)
    )


def one_rule(
    train: TrainingSet, others: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Fit a OneR classifier on categorical features and score `others`, also adding the selected `feature`."""
    model = fit_one_rule(train.counts.only(features))
    return model.transform(to_categorical(others, features)).withColumn(
        "feature", lit(model.feature)
    )


def tree(
    train: TrainingSet, others: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Fit a decision tree and score `others`."""
    model = fit_tree(
        _prepare_tree_features(train.rows, features),
        features,
        LABEL,
        seed=seed,
        max_depth=TREE_DEPTH,
    )
    return _with_prediction(model.transform(_prepare_tree_features(others, features)))


def forest(
    train: TrainingSet, others: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Fit a random forest and score `others`."""
    params = {
        "key": KEY,
        "seed": seed,
        "max_depth": FOREST_DEPTH,
        "n_trees": FOREST_TREES,
    }
    model = fit_forest(
        _prepare_tree_features(train.rows, features), features, LABEL, **params
    )
    return _with_prediction(model.transform(_prepare_tree_features(others, features)))


def network(
    train: TrainingSet, others: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Train a feed-forward network with one hidden layer on standardised features and score `others`."""
    train_df, others = _standardize(train, others, features)
    return _with_prediction(
        train_network(train_df, features, LABEL, NETWORK, key=KEY, seed=seed).transform(
            others
        )
    )


def neighbors(
    train: TrainingSet, others: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Classify `others` by majority vote of the five nearest training interviews, using standardised features."""
    train_df, others = _standardize(train, others, features)
    return predict_knn(others, train_df, features, LABEL, k=N_NEIGHBORS, key=KEY)


def _predict_non_training_rows(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier,
    column_ddl: str,
    seed: int,
) -> DataFrame:
    """Return the key, label, column declared by `column_ddl` and prediction for each non-training interview."""
    empty_df = inline_table(
        spark, [], f"{KEY} bigint, {LABEL} int, {column_ddl}, predicted int"
    )
    interviews = materialize(read_interviews(spark, data_dir))
    train_df = interviews.filter("is_train")
    if train_df.isEmpty():
        return empty_df
    return classifier(
        TrainingSet(train_df), interviews.filter("NOT is_train"), FEATURES, seed
    ).select(empty_df.columns)


def arthritis_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive Bayes predictions and posterior probabilities, using all features."""
    return _predict_non_training_rows(
        spark, data_dir, naive_bayes, "probability double", DEFAULT_SEED
    )


def arthritis_mixed_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive Bayes predictions and posterior probabilities, without binning the measurements."""
    return _predict_non_training_rows(
        spark, data_dir, mixed_naive_bayes, "probability double", DEFAULT_SEED
    )


def arthritis_one_rule_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OneR predictions from the most predictive feature, with the feature's name on every row."""
    return _predict_non_training_rows(
        spark, data_dir, one_rule, "feature string", DEFAULT_SEED
    )


def arthritis_decision_tree(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return decision tree predictions and probabilities, using all features."""
    return _predict_non_training_rows(spark, data_dir, tree, "probability double", seed)


def arthritis_random_forest(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return random forest predictions and probabilities, using all features."""
    return _predict_non_training_rows(
        spark, data_dir, forest, "probability double", seed
    )


def arthritis_neural_network(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return feed-forward network predictions and probabilities, using all features."""
    return _predict_non_training_rows(
        spark, data_dir, network, "probability double", seed
    )


def arthritis_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict by majority vote of the five nearest training interviews on unscaled age, height, weight and sick days.

    Interviews missing any of the four measurements are excluded.
    """
    interviews = read_interviews(spark, data_dir).dropna(subset=MEASUREMENTS)
    complete_cases = materialize(
        interviews.select(KEY, *MEASUREMENTS, LABEL, "is_train")
    )
    train_df = complete_cases.filter("is_train")
    others = complete_cases.filter("NOT is_train")
    predictions = predict_knn(
        others, train_df, MEASUREMENTS, LABEL, k=N_NEIGHBORS, key=KEY
    )
    return predictions.select(KEY, LABEL, "votes", "max_squared_distance", "predicted")
