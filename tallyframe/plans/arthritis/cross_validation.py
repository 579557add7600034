"""Stratified cross-validation of the feature selection and naive Bayes pipeline.

Both stages depend on the training data only through counts, so all folds are aggregated in a single pass and each
fold's training counts are the sum over the other folds. This avoids duplicating rows per fold.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    map_from_arrays,
    sequence,
    sort_array,
    when,
)

from tallyframe.functions.metrics import accuracy, predicted_class
from tallyframe.functions.numbers import sigmoid
from tallyframe.models.count_tables import evidence, pivot_label_counts
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.ordering import (
    top_n_per_group,
    compute_group_sizes,
    with_group_running_totals,
)
from tallyframe.operators.selection import RANK_DECIMALS, gain_ratios, label_counts
from tallyframe.plans.arthritis.grid import N_RANKED_FEATURES
from tallyframe.plans.arthritis.interviews import (
    FEATURES,
    KEY,
    LABEL,
    to_categorical,
    is_labelled,
    read_interviews,
)
from tallyframe.storage import keeps_only_result, materialize

N_FOLDS = 10
# Round the log-odds so floating-point error cannot flip a prediction when the evidence cancels exactly.
LOG_ODDS_DECIMALS = 12


@keeps_only_result
def arthritis_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for each labelled interview, with its fold's features and accuracy.

    Within each label, interviews are assigned round-robin to ten folds in ID order. Each fold is scored by naive Bayes
    on the five features with the highest gain ratio in the other folds. Folds without training data produce no rows.
    """
    folds_df = materialize(
        _with_folds(
            materialize(
                to_categorical(read_interviews(spark, data_dir).filter(is_labelled()))
            )
        )
    )
    train_counts = materialize(_training_counts(folds_df))
    models = materialize(_fit_fold_models(train_counts))
    weights = pivot_label_counts(train_counts, ["fold"]).select(
        "fold", "feature", "category", evidence().alias("evidence")
    )
    weights = materialize(weights)
    n_weights = weights.count()

    category_by_feature = map_from_arrays(lit(list(FEATURES)), array(*FEATURES))
    scored = join_lookup(folds_df, models, ["fold"], N_FOLDS)
    for feature_index in range(N_RANKED_FEATURES):
        feature = col("features")[feature_index]
        with_join_keys = scored.withColumns(
            {"feature": feature, "category": category_by_feature[feature]}
        )
        with_evidence = join_lookup(
            with_join_keys, weights, ["fold", "feature", "category"], n_weights, "left"
        ).fillna(0.0, "evidence")
        scored = with_evidence.withColumn(
            "log_odds", col("log_odds") + col("evidence")
        ).drop("evidence")

    features = array_join("features", ",").alias("features")
    probability = sigmoid(F.round("log_odds", LOG_ODDS_DECIMALS)).alias("probability")
    predictions = scored.select(KEY, "fold", LABEL, features, probability)
    predictions = materialize(
        predictions.withColumn("predicted", predicted_class("probability", 0.5))
    )
    accuracies = predictions.groupBy("fold").agg(
        accuracy(LABEL, "predicted").alias("fold_accuracy")
    )
    return join_lookup(predictions, accuracies, ["fold"], N_FOLDS)


def _with_folds(labelled_df: DataFrame) -> DataFrame:
    numbered = with_group_running_totals(
        labelled_df,
        [LABEL],
        [KEY],
        {"turn": lit(1)},
        compute_group_sizes(labelled_df, [LABEL]),
    )
    return numbered.select(
        KEY,
        *FEATURES,
        LABEL,
        ((col("turn") - 1) % N_FOLDS + 1).cast("int").alias("fold")
    )


def _training_counts(folds_df: DataFrame) -> DataFrame:
    """For each `fold`, sum the `label_counts` of all other folds."""
    other_folds = explode(array_remove(sequence(lit(1), lit(N_FOLDS)), col("fold")))
    counts = label_counts(folds_df, FEATURES, LABEL, by=["fold"]).withColumn(
        "fold", other_folds
    )
    return counts.groupBy("fold", "feature", "category", "label").agg(
        F.sum("n").alias("n")
    )


def _fit_fold_models(train_counts: DataFrame) -> DataFrame:
    """Return each fold's sorted `features` and the baseline `log_odds` for a row with only unseen categories."""
    rank_order = [F.round("gain_ratio", RANK_DECIMALS).desc(), "feature"]
    selected = top_n_per_group(
        gain_ratios(train_counts, ["fold"]), ["fold"], rank_order, N_RANKED_FEATURES
    )
    grouped_counts = pivot_label_counts(train_counts, ["fold"]).groupBy(
        "fold", "feature"
    )
    totals = grouped_counts.agg(
        count("*").alias("n_categories"),
        F.sum("n0").alias("n0"),
        F.sum("n1").alias("n1"),
    )
    n0 = col("n0")
    n1 = col("n1")
    n_categories = col("n_categories")
    prior_log_odds = (
        when(n0 == 0, float("inf"))
        .when(n1 == 0, float("-inf"))
        .otherwise(log(n1) - log(n0))
    )
    unseen_log_ratio = F.sum(log((n0 + n_categories) / (n1 + n_categories)))
    return (
        selected.join(totals, ["fold", "feature"])
        .groupBy("fold")
        .agg(
            sort_array(collect_list("feature")).alias("features"),
            (F.max(prior_log_odds) + unseen_log_ratio).alias("log_odds"),
        )
    )
