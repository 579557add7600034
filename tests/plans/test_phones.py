"""Tests for the phone price classifiers against the exact optima of their objective functions."""

import numpy as np
import pytest

from tallyframe.equivalent_sql import get_equivalent_sql
from tallyframe.plans import phones
from tests.brute_force import (
    class_intervals,
    interval_losses,
    logistic_regression,
    support_vector_solution,
)
from tests.support import run_sql_to_pandas, to_pandas

pytestmark = pytest.mark.parametrize(
    "data_dir", ["small_dir", "odd_dir"], indirect=True
)


def points(data_dir, dataset):
    rows = run_sql_to_pandas(
        data_dir,
        f"FROM ({get_equivalent_sql(phones.phone_labelled_points)}) WHERE dataset = '{dataset}'",
    )
    return rows.iloc[:, 3:].to_numpy(), rows.label.to_numpy()


def compute_logistic_objectives(data_dir, weights, penalty):
    """Return the L2-regularized logistic loss at the given weights and at the optimal weights."""
    features, labels = points(data_dir, "train")
    has_variance = np.ptp(features, axis=0) > 0
    assert not np.any(np.array(weights)[~has_variance])
    features = features[:, has_variance]
    ridge = penalty * features.var(axis=0, ddof=1)
    optimal_weights, _ = logistic_regression(features, labels, ridge * len(labels))
    return [
        np.logaddexp(0, (1 - 2 * labels) * (features @ w)).mean() + ridge @ w**2 / 2
        for w in (np.array(weights)[has_variance], optimal_weights)
    ]


def compute_confusion_counts(data_dir, weights):
    features, labels = points(data_dir, "test")
    predicted = features @ weights > 0
    return [
        int(((labels == a) & (predicted == b)).sum())
        for a, b in ((1, 1), (0, 0), (0, 1), (1, 0))
    ]


def assert_test_metrics_match(row, data_dir):
    tp, tn, fp, fn = compute_confusion_counts(data_dir, row.weights)
    assert row[1:7] == (
        len(points(data_dir, "train")[1]),
        tp + tn + fp + fn,
        tp,
        tn,
        fp,
        fn,
    )
    assert row[7:] == pytest.approx(
        (tp / (tp + fp), tp / (tp + fn), 2 * tp / (2 * tp + fp + fn))
    )


def test_logistic_classifier(spark, data_dir):
    row = phones.phone_price_logistic(spark, data_dir).first()
    actual_loss, min_loss = compute_logistic_objectives(data_dir, row.weights, 0.5)
    assert actual_loss == pytest.approx(min_loss, rel=1e-5)
    assert_test_metrics_match(row, data_dir)


def test_support_vector_classifier(spark, data_dir):
    row = phones.phone_price_svm(spark, data_dir).first()
    features, labels = points(data_dir, "train")
    intervals = class_intervals(labels)
    costs = np.full(len(labels), 1 / (0.2 * len(labels)))
    _, min_loss = support_vector_solution(
        features @ features.T, *intervals, costs, fit_intercept=False
    )
    actual_loss = (
        interval_losses(features @ row.weights, *intervals).mean()
        + 0.1 * np.square(row.weights).sum()
    )
    assert actual_loss == pytest.approx(0.2 * min_loss, rel=0.005)
    assert_test_metrics_match(row, data_dir)


def test_penalty_sweep(spark, data_dir):
    rows = sorted(phones.phone_penalty_sweep(spark, data_dir).collect())
    assert [row.penalty for row in rows] == [0.005, 0.05, 0.5, 5]
    for row in rows:
        actual_loss, min_loss = compute_logistic_objectives(
            data_dir, row.weights, row.penalty
        )
        tp, _, fp, fn = compute_confusion_counts(data_dir, row.weights)
        assert (row.objective, actual_loss) == pytest.approx(
            (min_loss, min_loss), rel=1e-6
        )
        assert row.f1_score == pytest.approx(2 * tp / (2 * tp + fp + fn))


def test_saved_models_match_trained_models_and_score_every_valid_line(
    spark, data_dir, tmp_path
):
    scored = to_pandas(
        phones.phone_stored_model_scoring(spark, data_dir, str(tmp_path)),
        "margin",
        "label",
    )
    saved_weights = {
        row.model: row.weights
        for row in spark.read.parquet(f"{tmp_path}/models").collect()
    }
    actual_loss, min_loss = compute_logistic_objectives(
        data_dir, saved_weights["logistic"], 0.5
    )
    assert actual_loss == pytest.approx(min_loss, rel=1e-5)
    assert saved_weights["svm"] == pytest.approx(
        phones.phone_price_svm(spark, data_dir).first().weights
    )
    features, labels = points(data_dir, "test")
    for model, weights in saved_weights.items():
        rows = scored[scored.model == model]
        np.testing.assert_allclose(rows.margin, np.sort(features @ weights), atol=1e-12)
        assert rows.line_id.is_unique and rows.label.sum() == labels.sum()
        assert (rows.predicted == (rows.margin > 0)).all()
