"""Tests for the endgame regressors against brute-force fits on the same training data."""

import numpy as np
import pytest

from tallyframe.equivalent_sql import get_equivalent_sql
from tallyframe.plans import endgame
from tests.brute_force import interval_losses, support_vector_solution
from tests.support import assert_same_rows, run_sql_to_pandas, to_pandas


def collect_and_check_models(spark, data_dir, query, param_col=None):
    """Run the assertions common to all models and yield (hyperparameter value, rows, training rows) for each."""
    cases = run_sql_to_pandas(
        data_dir, get_equivalent_sql(endgame.endgame_nearest_area_targets)
    ).dropna()
    expected = cases.sort_values("position_id")[
        ["position_id", "area", "target"]
    ].to_numpy()
    result = to_pandas(query(spark, data_dir), "position_id")
    assert (result.groupby("position_id").is_train.nunique() == 1).all()
    for param_value, rows in (
        result.groupby(param_col) if param_col else [(None, result)]
    ):
        assert np.array_equal(rows[["position_id", "area", "target"]], expected)
        assert rows.is_train.sum() == len(rows) // 2
        assert np.allclose(rows.test_rmse, compute_test_rmse(rows, rows.prediction))
        yield param_value, rows, rows[rows.is_train]


def compute_test_rmse(rows, predictions):
    return np.sqrt(((rows.target - predictions)[~rows.is_train] ** 2).mean())


def predict_unpruned_tree(train, areas):
    means = train.groupby("area").target.mean()
    return means.to_numpy()[
        np.abs(np.subtract.outer(areas.to_numpy(), means.index.to_numpy())).argmin(
            axis=1
        )
    ]


def test_polynomial_regression_matches_least_squares_fit(spark, data_dir):
    fitted = list(
        collect_and_check_models(
            spark, data_dir, endgame.endgame_polynomial_regression, "degree"
        )
    )
    assert [degree for degree, _, _ in fitted] == [3, 4, 5, 6, 7]
    for degree, rows, train in fitted:
        reference_fit = np.polynomial.Chebyshev.fit(train.area, train.target, degree)
        np.testing.assert_allclose(
            rows.prediction, reference_fit(rows.area), rtol=1e-6, atol=1e-6
        )


def test_knn_breaks_ties_by_position_id(spark, data_dir):
    fitted = list(
        collect_and_check_models(
            spark, data_dir, endgame.endgame_neighbor_regression, "k"
        )
    )
    assert [k for k, _, _ in fitted] == list(range(1, 10))
    for k, rows, train in fitted:
        for area, area_rows in rows.groupby("area"):
            nearest = np.argsort(np.abs(train.area.to_numpy() - area), kind="stable")[
                :k
            ]
            assert np.allclose(area_rows.prediction, train.target.iloc[nearest].mean())


def test_tree_predicts_mean_of_nearest_training_area(spark, data_dir):
    ((_, rows, train),) = collect_and_check_models(
        spark, data_dir, endgame.endgame_tree_regression
    )
    np.testing.assert_allclose(rows.prediction, predict_unpruned_tree(train, rows.area))


def test_random_forest_rmse_is_close_to_single_tree(spark, medium_dir):
    fitted = list(
        collect_and_check_models(
            spark, medium_dir, endgame.endgame_forest_regression, "n_trees"
        )
    )
    assert len({rows.test_rmse.iloc[0] for _, rows, _ in fitted}) == 9
    for _, rows, train in fitted:
        assert (rows.groupby("area").prediction.nunique() == 1).all()
        assert rows.prediction.between(train.target.min(), train.target.max()).all()
        assert rows.test_rmse.iloc[0] <= 1.5 * compute_test_rmse(
            rows, predict_unpruned_tree(train, rows.area)
        )


@pytest.mark.parametrize(
    ("query", "kernel"),
    [
        (endgame.endgame_svr_linear, lambda x: np.outer(x, x)),
        (endgame.endgame_svr_cubic, lambda x: (np.outer(x, x) + 1) ** 3),
        (
            endgame.endgame_svr_gaussian,
            lambda x: np.exp(-0.1 * np.subtract.outer(x, x) ** 2),
        ),
    ],
    ids=["linear", "cubic", "gaussian"],
)
def test_svr_loss_matches_exact_solution(spark, data_dir, query, kernel):
    ((_, rows, train),) = collect_and_check_models(spark, data_dir, query)
    grouped = train.groupby(["area", "target", "prediction"]).size().reset_index()
    x, y, predictions, counts = grouped.to_numpy().T
    exact, _ = support_vector_solution(kernel(x), y - 0.1, y + 0.1, 100 * counts)
    actual_loss, exact_loss = (
        interval_losses(np.array([predictions, exact]), y - 0.1, y + 0.1)
        @ counts
        / counts.sum()
    )
    assert actual_loss == pytest.approx(exact_loss, abs=1e-3)
    assert (rows.groupby("area").prediction.nunique() == 1).all()


def test_comparison_covers_all_models_and_averages_rmse_per_family(
    spark, medium_dir, tmp_path
):
    result = to_pandas(
        endgame.endgame_regressor_comparison(spark, medium_dir, str(tmp_path))
    )
    cases = run_sql_to_pandas(
        medium_dir, get_equivalent_sql(endgame.endgame_nearest_area_targets)
    ).dropna()
    assert {
        family: " ".join(sorted(rows.setting))
        for family, rows in result.groupby("family")
    } == {
        "polynomial": "3 4 5 6 7",
        "neighbors": "1 2 3 4 5 6 7 8 9",
        "tree": "full",
        "forest": "1 2 3 4 5 6 7 8 9",
        "svr": "linear poly rbf",
    }
    assert set(zip(result.n_train, result.n_test)) == {
        (len(cases) // 2, len(cases) - len(cases) // 2)
    }
    assert np.allclose(
        result.family_rmse, result.groupby("family").rmse.transform("mean").round(4)
    )
    noise_std = (cases.target - cases.groupby("area").target.transform("mean")).std()
    assert (result.rmse > 0.7 * noise_std).all() and (
        result.family_rmse < 0.3 * cases.target.std()
    ).all()

    leaderboard = endgame.endgame_family_leaderboard(spark, medium_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/leaderboard"), leaderboard)
    best_by_family = result.sort_values(["rmse", "setting"]).groupby("family").first()
    assert {row.family: row.best_setting for row in leaderboard.collect()} == dict(
        best_by_family.setting
    )


def test_repeated_holdout_aggregates_rmse_across_splits(spark, odd_dir):
    summary = to_pandas(
        endgame.endgame_repeated_holdout(spark, odd_dir, seed=1, n_splits=2),
        "family",
        "setting",
    )
    comparisons = [
        endgame.endgame_regressor_comparison(spark, odd_dir, seed=seed)
        for seed in (1, 2)
    ]
    rmses = np.array(
        [to_pandas(comparison, "family", "setting").rmse for comparison in comparisons]
    )
    assert set(summary.n_splits) == {2} and (summary.sd_rmse > 0).all()
    np.testing.assert_allclose(summary.mean_rmse, rmses.mean(axis=0))
    np.testing.assert_allclose(summary.sd_rmse, rmses.std(axis=0, ddof=1))


def test_position_prediction_uses_best_model(spark, data_dir, tmp_path):
    result = to_pandas(
        endgame.endgame_position_prediction(spark, data_dir, str(tmp_path)),
        "position_id",
    )
    triangles = run_sql_to_pandas(
        data_dir, get_equivalent_sql(endgame.endgame_nearest_area_targets)
    ).sort_values("position_id")
    cases = triangles.dropna()
    shared_cols = ["position_id", "area", "match_id", "target"]
    assert (
        np.array_equal(result[shared_cols], cases[shared_cols])
        and result.is_train.sum() == len(cases) // 2
    )

    rmses = (
        to_pandas(endgame.endgame_regressor_comparison(spark, data_dir))
        .set_index(["family", "setting"])
        .rmse
    )
    ((family, setting, rmse),) = set(
        zip(result.family, result.setting, result.test_rmse)
    )
    assert np.allclose(
        [
            rmses[family, setting],
            rmses.min(),
            compute_test_rmse(result, result.prediction),
        ],
        rmse,
    )

    target_outcomes = {"two": "one", "three": "two", "four": "three"}
    for (outcome, prediction), rows in result.groupby(
        [cases.outcome.to_numpy(), "prediction"]
    ):
        candidates = triangles[triangles.outcome == target_outcomes[outcome]]
        assert set(rows.predicted_id) == {
            candidates.position_id[(candidates.area - prediction).abs().idxmin()]
        }
    hits = (result.predicted_id == result.match_id)[~result.is_train]
    assert spark.read.parquet(f"{tmp_path}/hits").first() == pytest.approx(
        (len(hits), hits.mean())
    )
