"""Single-feature regression models, compared on a hold-out split.

A single-feature model is a curve, so each model family returns its `prediction` per `setting` and distinct `x`.
Samples are first aggregated to counts per distinct (x, y). Errors are computed from those counts, and the
samples are only read again when row-level predictions are needed.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tallyframe.functions.aggregates import weighted_mean
from tallyframe.functions.metrics import rmse
from tallyframe.functions.numbers import evaluate_polynomial
from tallyframe.functions.randomness import bootstrap_count, uniform
from tallyframe.models.blocks import numeric_blocks
from tallyframe.models.kernels import FeatureMap
from tallyframe.models.support_vectors import fit_support_vector_regression
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.nearest import nearest_value_join
from tallyframe.operators.ordering import top_n_per_group, with_running_totals
from tallyframe.storage import materialize


class HoldoutSplit:
    """Samples with a unique `key`, a finite feature `x`, a finite target `y` and an `is_train` flag."""

    def __init__(self, samples: DataFrame):
        self.cases = samples
        self.training_cases = samples.filter("is_train")
        is_train = col("is_train")
        counts = count_if(is_train).alias("n_train"), count_if(~is_train).alias(
            "n_test"
        )
        self.cells = materialize(samples.groupBy("x", "y").agg(*counts))
        self.training_cells = self.cells.filter(col("n_train") > 0).drop("n_test")
        train_x = when(col("n_train") > 0, col("x"))
        self.n_cells, *self.training_range = self.cells.agg(
            count("*"), F.min(train_x), F.max(train_x)
        ).first()

    def landmarks(self, n_bins: int) -> np.ndarray:
        """Split the training range into `n_bins` equal-width bins and return the minimum x of each non-empty bin.

        This returns every training value if no two are less than one bin width apart.
        """
        low, high = self.training_range
        scaled_x = (col("x") / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
        bins = self.training_cells.groupBy(
            least(floor(scaled_x * n_bins), lit(n_bins - 1))
        )
        return np.sort([x for _, x in bins.min("x").collect()]).reshape(-1, 1)

    def curves(self, predictions: Mapping[int | str, Column]) -> DataFrame:
        """Evaluate each setting's prediction expression at every distinct `x`."""
        models = (
            struct(lit(name).alias("setting"), y.alias("prediction"))
            for name, y in predictions.items()
        )
        return self.cells.select("x").distinct().select("x", inline(array(*models)))

    def errors(self, curves: DataFrame) -> DataFrame:
        """Compute `test_rmse`, the root mean squared error on the held-out samples, per `setting`."""
        return (
            self.cells.join(curves, "x")
            .groupBy("setting")
            .agg(rmse("y", "prediction", "n_test").alias("test_rmse"))
        )

    def predictions(self, curves: DataFrame, n_settings: int) -> DataFrame:
        """Return one row per sample and `setting`, with its `prediction` and that setting's `test_rmse`."""
        curves = materialize(curves)
        scored = join_lookup(curves, self.errors(curves), ["setting"], n_settings)
        return join_lookup(self.cases, scored, ["x"], self.n_cells * n_settings)


def polynomial_curves(data: HoldoutSplit, degrees: Sequence[int]) -> DataFrame:
    """Fit least-squares polynomials. Predictions are null unless the distinct training values outnumber the degree.

    One pass builds the triangular QR factor for the highest degree (Demmel et al. 2012), and lower degrees reuse
    its leading submatrices. Normal equations would square the already large condition number of high powers.
    """
    n_powers = max(degrees) + 1
    n_values = len(data.training_cells.select("x").distinct().take(n_powers))
    solvable = [degree for degree in degrees if degree < n_values]
    predictions = dict.fromkeys(degrees, lit(None).cast("double"))

    def compute_r_factor(block: np.ndarray) -> np.ndarray:
        x, y, frequency = block.T
        rows = np.column_stack([np.vander(x, n_powers, increasing=True), y])
        return np.linalg.qr(rows * np.sqrt(frequency)[:, None], mode="r")

    if solvable:
        low, high = data.training_range
        x_norm = (col("x") - (low + high) / 2) / ((high - low) / 2 or 1.0)
        with numeric_blocks(
            data.training_cells.select(x_norm, "y", "n_train"), data.n_cells
        ) as blocks:
            r_factor = blocks.reduce(
                compute_r_factor, lambda a, b: np.linalg.qr(np.vstack([a, b]), mode="r")
            )
        for degree in solvable:
            leading = r_factor[: degree + 1]
            predictions[degree] = evaluate_polynomial(
                x_norm, np.linalg.solve(leading[:, : degree + 1], leading[:, -1])
            )
    return data.curves(predictions)


def support_vector_curves(
    data: HoldoutSplit,
    kernels: Mapping[str, Callable[[HoldoutSplit], FeatureMap]],
    *,
    cost: float,
    epsilon: float
) -> DataFrame:
    """Fit a support vector regression with each named kernel. Predictions are null if the training set is empty."""

    def fit_predict(kernel: Callable[[HoldoutSplit], FeatureMap]) -> Column:
        if data.training_range[0] is None:
            return lit(None).cast("double")
        settings = {
            "cost": cost,
            "epsilon": epsilon,
            "frequency": "n_train",
            "n_rows": data.n_cells,
        }
        return fit_support_vector_regression(
            data.training_cells, ["x"], "y", kernel(data), **settings
        ).decision_value()

    return data.curves({name: fit_predict(kernel) for name, kernel in kernels.items()})


def neighbor_curves(data: HoldoutSplit, counts: Sequence[int]) -> DataFrame:
    """Predict the mean target of the k nearest training samples (all, if fewer), breaking ties by smallest key.

    Only the first k samples at each value can be neighbours, and only at the k training values on either side
    of x. Indexing the training values turns the search into one equi-join that covers every k.
    """
    max_k = max(counts)
    x_values = data.cells.groupBy("x").agg(
        (F.sum("n_train") > 0).cast("int").alias("is_trained")
    )
    indexed = materialize(
        with_running_totals(
            x_values, ["x"], {"place": "is_trained"}, n_rows=data.n_cells
        )
    )
    candidates = (
        top_n_per_group(data.training_cases, ["x"], ["key"], max_k)
        .join(indexed, "x")
        .select("place", col("x").alias("neighbor_x"), "key", "y")
    )
    position = col("place")
    search_positions = indexed.select(
        "x", explode(sequence(position - max_k + 1, position + max_k)).alias("place")
    )
    distance_window = Window.partitionBy("x").orderBy(
        F.abs(col("x") - col("neighbor_x")).asc_nulls_last(), "key"
    )
    return (
        search_positions.join(candidates, "place", "left")
        .withColumn("rank", row_number().over(distance_window))
        .filter(col("rank") <= max_k)
        .withColumn("setting", explode(lit(list(counts))))
        .filter(col("rank") <= col("setting"))
        .groupBy("x", "setting")
        .agg(avg("y").alias("prediction"))
    )


def _join_nearest_leaf_mean(
    points: DataFrame, leaves: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each point to the `mean` of the leaf with the nearest x, breaking ties by lower x."""
    matched = nearest_value_join(
        points, leaves.withColumn("leaf", struct("x", "mean")), "x", "leaf", by
    )
    return matched.select(*points.columns, col("match_key.mean").alias("prediction"))


def tree_curve(data: HoldoutSplit, setting: str = "full") -> DataFrame:
    """Compute the predictions of a fully grown squared-error regression tree.

    With one feature, the tree has one leaf per training value and thresholds at the midpoints, regardless of
    split order. It can therefore be computed directly and exactly, with no limit on depth or bins.
    """
    leaves = data.training_cells.groupBy("x").agg(
        weighted_mean("y", "n_train").alias("mean")
    )
    return _join_nearest_leaf_mean(
        data.cells.select("x", lit(setting).alias("setting")).distinct(), leaves
    )


def forest_curves(data: HoldoutSplit, sizes: Sequence[int], seed: int) -> DataFrame:
    """Average fully grown trees, each fitted on its own bootstrap resample. A forest of size n uses the first n trees.

    As in `pyspark.ml`, resampling uses the Poisson bootstrap, which needs no shuffle. If a resample of a very
    small training set is empty, its tree is fitted on the original training set instead.
    """
    tree_id = explode(sequence(lit(1), lit(max(sizes)))).alias("tree")
    resampled = materialize(
        data.training_cases.select("key", "x", "y", tree_id)
        .withColumn("luck", uniform(seed, "bootstrap", "key", "tree"))
        .withColumn("copies", bootstrap_count("luck"))
        .groupBy("tree", "x")
        .agg(weighted_mean("y", "copies").alias("mean"), avg("y").alias("plain_mean"))
    )
    empty_trees = [
        tree
        for tree, n_leaves in resampled.groupBy("tree").agg(count("mean")).collect()
        if not n_leaves
    ]
    mean = when(col("tree").isin(empty_trees), col("plain_mean")).otherwise(col("mean"))
    leaves = resampled.withColumn("mean", mean).dropna(subset="mean")
    trees = _join_nearest_leaf_mean(
        data.cells.select("x").distinct().select("x", tree_id), leaves, by=["tree"]
    )
    running_mean = avg("prediction").over(Window.partitionBy("x").orderBy("tree"))
    forests = trees.select(
        "x", col("tree").alias("setting"), running_mean.alias("prediction")
    )
    return forests.filter(col("setting").isin(*sizes))
