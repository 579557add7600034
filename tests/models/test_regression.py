"""Tests for univariate regressors on continuous data, which pre-aggregation cannot shrink, and on tiny datasets."""

import numpy as np
import pytest

from tallyframe.models import regression
from tallyframe.models.kernels import gaussian_kernel
from tests.support import to_pandas, create_spark_df

RNG = np.random.default_rng(8)
X = np.sort(RNG.uniform(1_000, 1_010, 3_000))
Y = np.sin(X) + RNG.normal(0, 0.1, 3_000)
IS_TRAIN = RNG.random(3_000) < 0.5
GAUSSIAN = {"rbf": lambda split: gaussian_kernel(split.landmarks(256), 0.5)}


@pytest.fixture(scope="module")
def wave(spark):
    return regression.HoldoutSplit(
        create_spark_df(spark, key=range(3_000), x=X, y=Y, is_train=IS_TRAIN)
    )


def get_predictions(curves_df, setting):
    rows = to_pandas(curves_df, "x")
    return rows.prediction[rows.setting == setting].to_numpy()


def test_high_degree_polynomial_is_stable_on_uncentered_data(wave):
    reference_fit = np.polynomial.Chebyshev.fit(X[IS_TRAIN], Y[IS_TRAIN], 7)
    np.testing.assert_allclose(
        get_predictions(regression.polynomial_curves(wave, [2, 7]), 7),
        reference_fit(X),
        atol=1e-9,
    )


def test_knn_and_tree_match_brute_force(wave):
    y_by_distance = Y[IS_TRAIN][np.argsort(np.abs(np.subtract.outer(X, X[IS_TRAIN])))]
    np.testing.assert_allclose(
        get_predictions(regression.neighbor_curves(wave, [1, 4]), 4),
        y_by_distance[:, :4].mean(axis=1),
    )
    np.testing.assert_allclose(
        get_predictions(regression.tree_curve(wave), "full"), y_by_distance[:, 0]
    )


def test_larger_forest_and_rbf_svr_approach_noise_floor(wave):
    forest_rmse = dict(
        wave.errors(regression.forest_curves(wave, [1, 9], seed=1)).collect()
    )
    svr_rmse = (
        wave.errors(
            regression.support_vector_curves(wave, GAUSSIAN, cost=1.0, epsilon=0.1)
        )
        .first()
        .test_rmse
    )
    assert 0.09 < svr_rmse < 0.11 < forest_rmse[9] < forest_rmse[1] < 0.16


@pytest.mark.parametrize("count", [1, 7, 10**9])
def test_landmarks_are_minimum_of_each_equal_width_bin(wave, count):
    values = X[IS_TRAIN]
    bins = np.minimum(
        np.floor((values - values[0]) / np.ptp(values) * count), count - 1
    )
    np.testing.assert_array_equal(
        wave.landmarks(count)[:, 0], values[np.unique(bins, return_index=True)[1]]
    )


def test_handles_single_training_row(spark):
    split = regression.HoldoutSplit(
        create_spark_df(
            spark, key=[1, 2], x=[1.0, 9.0], y=[4.0, 7.0], is_train=[True, False]
        )
    )
    for curves_df in (
        regression.neighbor_curves(split, [1, 9]),
        regression.forest_curves(split, range(1, 10), seed=1),
    ):
        assert {row.test_rmse for row in split.errors(curves_df).collect()} == {3}
    assert set(split.errors(regression.polynomial_curves(split, [0, 1])).collect()) == {
        (0, 3),
        (1, None),
    }


def test_empty_training_set_returns_null_predictions(spark):
    split = regression.HoldoutSplit(
        create_spark_df(spark, key=[1], x=[1.0], y=[4.0], is_train=[False])
    )
    for curves_df in (
        regression.polynomial_curves(split, [3]),
        regression.neighbor_curves(split, [3]),
        regression.tree_curve(split),
        regression.forest_curves(split, [3], seed=1),
        regression.support_vector_curves(split, GAUSSIAN, cost=1.0, epsilon=0.1),
    ):
        assert [row.prediction for row in curves_df.collect()] == [None]
