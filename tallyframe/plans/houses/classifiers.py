"""Neural network and SVM price classifiers. Both use labelled houses with complete features, scaled to [0, 1]."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, var_pop

from tallyframe.functions.metrics import accuracy, predicted_class
from tallyframe.models.kernels import polynomial_kernel
from tallyframe.models.network import (
    EpochMetrics,
    Network,
    NetworkSettings,
    train_network,
)
from tallyframe.models.support_vectors import fit_support_vector_classifier
from tallyframe.operators.scaling import fit_min_max_scaler
from tallyframe.operators.splitting import (
    Sizes,
    Split,
    holdout_sizes,
    split_exactly,
    validation_sizes,
)
from tallyframe.plans import DEFAULT_SEED
from tallyframe.plans.houses.preparation import (
    FEATURES,
    HOLDOUT_FRACTION,
    KEY,
    LABEL,
    filter_finite_features,
)
from tallyframe.session import run_concurrently
from tallyframe.sources.reports import Report
from tallyframe.sources.tables import HOUSES
from tallyframe.storage import inline_table, new_shared_path

# Model hyperparameters.
NETWORK = NetworkSettings(
    hidden=(32, 32),
    epochs=100,
    batch_size=32,
    learning_rate=0.08,
    epochs_per_average=20,
)
KERNEL_DEGREE = 3
KERNEL_COST = 1.0


def _split_houses(spark: SparkSession, data_dir: str, sizes: Sizes, seed: int) -> Split:
    valid_df = filter_finite_features(HOUSES.read(spark, data_dir)).filter(
        col(LABEL).isin(0, 1)
    )
    tasks = {
        "split": partial(split_exactly, valid_df, KEY, sizes, seed),
        "scaler": partial(fit_min_max_scaler, valid_df, FEATURES),
    }
    split, scaler = run_concurrently(spark, tasks).values()
    return split._replace(rows=scaler.transform(split.rows))


def _train(split: Split, seed: int, checkpoint_dir: str) -> Network:
    return train_network(
        split.subset("train", "validation"),
        FEATURES,
        LABEL,
        NETWORK,
        key=KEY,
        seed=seed,
        is_validation=col("subset") == "validation",
        progress_dir=checkpoint_dir,
    )


def _history_to_df(split: Split, network: Network) -> DataFrame:
    sizes = split.sizes["train"], split.sizes["validation"]
    rows = [
        (epoch, *sizes, *metrics) for epoch, metrics in enumerate(network.history, 1)
    ]
    metrics_schema = ", ".join(f"{name} double" for name in EpochMetrics._fields)
    return inline_table(
        split.rows.sparkSession,
        rows,
        f"epoch int, n_train bigint, n_validation bigint, {metrics_schema}",
    )


def _train_and_get_history(
    spark: SparkSession, data_dir: str, output_dir: str | None, seed: int
) -> DataFrame:
    split = _split_houses(spark, data_dir, validation_sizes(HOLDOUT_FRACTION), seed)
    return _history_to_df(
        split,
        _train(split, seed, output_dir or new_shared_path(spark, "house-network")),
    )


def _report_predictions(
    write: Callable[[str, DataFrame], DataFrame],
    scored: DataFrame,
    score_col: str,
    threshold: float,
) -> DataFrame:
    predicted = predicted_class(score_col, threshold).alias("predicted")
    predictions = write(
        "predictions", scored.select(KEY, "subset", LABEL, score_col, predicted)
    )
    metrics = count("*").alias("n"), accuracy(LABEL, "predicted").alias("accuracy")
    write("subsets", predictions.groupBy("subset").agg(*metrics))
    return predictions


def house_network_loss_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the network and return its training and validation loss after each epoch.

    Training is checkpointed to `output_dir`. Rerun with the same directory to resume after an interruption.
    """
    return _train_and_get_history(spark, data_dir, output_dir, seed).drop(
        "accuracy", "val_accuracy"
    )


def house_network_accuracy_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the network and return its training and validation accuracy after each epoch.

    Training is skipped if `output_dir` contains a completed `house_network_loss_history` run.
    """
    return _train_and_get_history(spark, data_dir, output_dir, seed).drop(
        "loss", "val_loss"
    )


def house_price_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the 10-32-32-1 network on 70% of the houses and return every house's probability and prediction.

    Writes `model`, `loss_history` (including per-epoch accuracy), `predictions` and `subsets` (size and accuracy
    per subset). Rerun with the same `output_dir` to resume after an interruption at any stage.
    """
    report = Report(spark, "house-network", output_dir)
    split = _split_houses(spark, data_dir, validation_sizes(HOLDOUT_FRACTION), seed)
    network = _train(split, seed, f"{report.folder}/model")
    report.write_once("loss_history", _history_to_df(split, network))
    return _report_predictions(
        report.write_once, network.transform(split.rows), "probability", threshold=0.5
    )


def _kernel_scale(train_df: DataFrame) -> float:
    """Return the kernel gamma: 1 / (number of features * variance of all feature values), or 1 if the variance is 0."""
    moments = train_df.agg(*map(avg, FEATURES), *map(var_pop, FEATURES)).first()
    means, variances = np.array(moments, dtype=np.float64).reshape(2, -1)
    total_variance = variances.mean() + means.var()
    return 1 / (len(FEATURES) * total_variance) if total_variance > 0 else 1.0


def house_price_kernel_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the cubic-kernel SVM on 70% of the houses and return every house's margin and prediction.

    Writes `predictions` and `subsets` (size and accuracy per subset).
    """
    report = Report(spark, "house-kernel-svm", output_dir)
    split = _split_houses(spark, data_dir, holdout_sizes(HOLDOUT_FRACTION), seed)
    train_df = split.subset("train")
    kernel = polynomial_kernel(
        len(FEATURES), KERNEL_DEGREE, gamma=_kernel_scale(train_df), offset=0.0
    )
    model = fit_support_vector_classifier(
        train_df, FEATURES, LABEL, kernel, cost=KERNEL_COST
    )
    return _report_predictions(
        report.write,
        split.rows.withColumn("margin", model.decision_value()),
        "margin",
        0.0,
    )
