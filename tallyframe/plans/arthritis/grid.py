"""Evaluate every combination of feature selector and classifier on the arthritis data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from tallyframe.functions.metrics import accuracy
from tallyframe.operators.selection import rank_gain_ratios, rank_one_rules
from tallyframe.plans import DEFAULT_SEED
from tallyframe.plans.arthritis import classifiers, selectors
from tallyframe.plans.arthritis.classifiers import TrainingSet
from tallyframe.plans.arthritis.interviews import (
    FEATURES,
    KEY,
    LABEL,
    is_labelled,
    read_interviews,
)
from tallyframe.session import run_concurrently
from tallyframe.storage import inline_table, materialize, scratch_space

N_RANKED_FEATURES = 5
CLASSIFIERS = {
    "forest": classifiers.forest,
    "neighbors": classifiers.neighbors,
    "network": classifiers.network,
    "tree": classifiers.tree,
    "naive_bayes": classifiers.naive_bayes,
    "one_rule": classifiers.one_rule,
}
GRID_SCHEMA = "selector string, classifier string, features string, n_train bigint, n_test bigint, accuracy double"

Features = tuple[str, ...]


def _select_features(train: TrainingSet) -> dict[str, Features]:
    def collect_feature_names(selected_df: DataFrame) -> Features:
        return tuple(sorted(row.feature for row in selected_df.collect()))

    def get_top_features(ranking: DataFrame) -> Features:
        return collect_feature_names(
            ranking.filter(col("rank_no") <= N_RANKED_FEATURES)
        )

    def select_from_counts() -> dict[str, Features]:
        counts = train.counts.cells
        rankers = {"one_rule": rank_one_rules, "gain_ratio": rank_gain_ratios}
        return {
            name: get_top_features(ranker(counts, FEATURES))
            for name, ranker in rankers.items()
        }

    selector_tasks = {
        "subset": lambda: collect_feature_names(
            selectors.select_by_subset_merit(train.rows)
        ),
        "correlation": lambda: get_top_features(
            selectors.rank_by_correlation(train.rows)
        ),
    }
    # Fit the scaler concurrently so it is ready when the classifiers need it.
    results = run_concurrently(
        train.rows.sparkSession,
        selector_tasks
        | {"counted": select_from_counts, "scaler": lambda: train.scaler},
    )
    return {name: results[name] for name in selector_tasks} | results["counted"]


def _test_accuracies(
    train: TrainingSet, test: DataFrame, features: Features, seed: int
) -> dict[str, float | None]:
    """Return each classifier's test accuracy. Rows are deduplicated on features and label, then weighted by count."""
    weighted_test = materialize(
        test.groupBy(*features, LABEL).agg(
            F.min(KEY).alias(KEY), count("*").alias("frequency")
        )
    )

    def evaluate(classifier: classifiers.Classifier) -> float | None:
        if features:
            predictions = classifier(train, weighted_test, features, seed)
        else:
            predictions = weighted_test.withColumn(
                "predicted", train.rows.agg((avg(LABEL) > 0.5).cast("int")).scalar()
            )
        return predictions.agg(accuracy(LABEL, "predicted", "frequency")).first()[0]

    return run_concurrently(
        test.sparkSession,
        {
            name: partial(evaluate, classifier)
            for name, classifier in CLASSIFIERS.items()
        },
    )


def arthritis_selector_classifier_grid(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the holdout accuracy for every combination of the four selectors and six classifiers.

    Feature selection and training use only labelled interviews before September; the other labelled ones form the
    test set. Selectors that choose the same features share fitted models. If no features are selected, the majority
    class is predicted.
    """
    with scratch_space(spark):
        labelled_df = materialize(
            read_interviews(spark, data_dir).filter(is_labelled())
        )
        train = TrainingSet(labelled_df.filter("is_train"))
        test = labelled_df.filter("NOT is_train")
        n_train, n_test = labelled_df.agg(
            count_if("is_train"), count_if(~col("is_train"))
        ).first()
        features_by_selector = _select_features(train) if n_train else {}
        evaluation_tasks = {
            features: partial(_test_accuracies, train, test, features, seed)
            for features in features_by_selector.values()
        }
        accuracies = run_concurrently(spark, evaluation_tasks)
    grid = [
        (
            selector,
            classifier,
            ",".join(features),
            n_train,
            n_test,
            accuracies[features][classifier],
        )
        for selector, features in features_by_selector.items()
        for classifier in CLASSIFIERS
    ]
    return inline_table(spark, grid, GRID_SCHEMA)
