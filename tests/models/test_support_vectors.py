"""Tests for kernel feature maps, distributed reduction, and support vector fits against exact solutions."""

import numpy as np
import pytest

from tallyframe.models import blocks, kernels
from tallyframe.models.linear import fit_hinge_classifier
from tallyframe.models.support_vectors import (
    fit_support_vector_classifier,
    fit_support_vector_regression,
)
from tests.brute_force import class_intervals, interval_losses, support_vector_solution
from tests.support import to_pandas, create_spark_df

POINTS = np.random.default_rng(5).normal(size=(60, 3))


@pytest.mark.parametrize(
    ("feature_map", "kernel"),
    [
        (
            kernels.polynomial_kernel(3, 3, gamma=0.7, offset=0.0),
            (0.7 * POINTS @ POINTS.T) ** 3,
        ),
        (
            kernels.polynomial_kernel(3, 4, gamma=0.7, offset=2.0),
            (0.7 * POINTS @ POINTS.T + 2) ** 4,
        ),
        (
            kernels.gaussian_kernel(POINTS, 0.1),
            np.exp(-0.1 * ((POINTS[:, None] - POINTS) ** 2).sum(axis=2)),
        ),
    ],
)
def test_feature_map_reproduces_its_kernel(feature_map, kernel):
    mapped = feature_map(POINTS)
    np.testing.assert_allclose(mapped @ mapped.T, kernel, atol=1e-9)
    np.testing.assert_allclose(
        feature_map.weighted_sum(POINTS, mapped[0]), kernel[0], atol=1e-7
    )


def test_tree_reduce_preserves_partition_order(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    with blocks.numeric_blocks(
        spark.range(0, 100, 1, 11).where("id NOT BETWEEN 20 AND 49")
    ) as row_blocks:
        values = row_blocks.reduce(np.ravel, lambda a, b: np.concatenate([a, b]))
    assert values.tolist() == [*range(20), *range(50, 100)]


@pytest.mark.parametrize("n_rows", [None, 60], ids=["distributed", "aggregated"])
def test_regression_objective_is_within_tolerance_of_minimum(spark, n_rows):
    x, noise, _ = POINTS.T
    y = 2 * x + 5 + noise**3
    frequencies = np.arange(60) % 4 + 1
    df = create_spark_df(spark, x=x, y=y, copies=frequencies)
    params = {
        "cost": 0.05,
        "epsilon": 0.3,
        "frequency": "copies",
        "n_rows": n_rows,
        "tolerance": 1e-4,
    }
    model = fit_support_vector_regression(
        df, ["x"], "y", kernels.linear_kernel(), **params
    )
    predictions = to_pandas(df.select(model.decision_value())).to_numpy()[:, 0]
    objective = model.weights[0] ** 2 / 2 + 0.05 * frequencies @ interval_losses(
        predictions, y - 0.3, y + 0.3
    )
    _, min_objective = support_vector_solution(
        np.outer(x, x), y - 0.3, y + 0.3, 0.05 * frequencies
    )
    assert objective == pytest.approx(min_objective, rel=1e-4)


def test_correctly_classified_outlier_does_not_affect_fit(spark):
    x, noise, _ = POINTS.T
    labels = (x + noise > 0).astype(int)
    df = create_spark_df(spark, x=[*x, 1e7], y=[*labels, 1]).coalesce(1)
    model = fit_support_vector_classifier(
        df, ["x"], "y", kernels.linear_kernel(), cost=1.0, fit_intercept=False
    )
    (weight,), intervals = model.weights, class_intervals(labels)
    _, min_objective = support_vector_solution(
        np.outer(x, x), *intervals, np.ones(60), fit_intercept=False
    )
    assert weight**2 / 2 + interval_losses(
        weight * x, *intervals
    ).sum() == pytest.approx(min_objective, rel=2e-3)


@pytest.mark.parametrize("label", [0, 1])
def test_classifier_trained_on_single_class_predicts_that_class(spark, label):
    df = create_spark_df(spark, x=POINTS[:, 0], y=[label] * 60).coalesce(1)
    model = fit_support_vector_classifier(
        df, ["x"], "y", kernels.linear_kernel(), cost=1.0
    )
    assert {row[0] > 0 for row in df.select(model.decision_value()).collect()} == {
        label == 1
    }


@pytest.mark.parametrize("label", [0, 1])
def test_classifies_correctly_when_squared_feature_overflows(spark, label):
    x, z, noise = POINTS.T
    labels = (x + z + noise > 0).astype(int)
    df = create_spark_df(
        spark, x=[*x, 1e200], z=[*z, 1.0], y=[*labels, label]
    ).coalesce(1)
    weights = np.array(
        fit_hinge_classifier(df, ["x", "z"], "y", penalty=1 / 61).weights
    )
    # When the outlier's label contradicts the trend, it forces the first feature's weight to nearly zero.
    active_features = POINTS[:, 1 - label : 2]
    intervals = class_intervals(labels)
    _, min_objective = support_vector_solution(
        active_features @ active_features.T,
        *intervals,
        np.ones(60),
        fit_intercept=False
    )
    objective = (
        weights @ weights / 2
        + interval_losses(POINTS[:, :2] @ weights, *intervals).sum()
    )
    assert (
        objective == pytest.approx(min_objective, rel=5e-3)
        and (2 * label - 1) * weights[0] * 1e200 >= 1
    )
