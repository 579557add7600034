"""Tests for the house queries against pandas, exact solutions and holdout accuracy thresholds."""

import math

import numpy as np
import pytest

from tallyframe.plans import houses
from tallyframe.sources.reports import Report
from tests.brute_force import class_intervals, interval_losses, support_vector_solution
from tests.support import assert_uniform_sample, run_sql_to_pandas, to_pandas

FEATURES = [f"f{i}" for i in range(10)]


def read_houses(data_dir):
    return (
        run_sql_to_pandas(data_dir, "FROM houses ORDER BY house_id")
        .set_index("house_id")
        .replace(np.inf, np.nan)
    )


def min_max_scale(houses_pdf):
    features = houses_pdf[FEATURES]
    return (features - features.min()) / (features.max() - features.min()).replace(0, 1)


def read_labeled_houses(data_dir):
    houses_pdf = read_houses(data_dir).dropna()
    return houses_pdf[houses_pdf.above_median.isin([0, 1])]


def expected_split_sizes(n):
    n_holdout = math.ceil(3 * n / 10)
    return {
        "train": n - n_holdout,
        "validation": n_holdout // 2,
        "test": math.ceil(n_holdout / 2),
    }


def test_profile_preview_and_scaling(spark, data_dir):
    houses_pdf = read_houses(data_dir)
    assert sorted(
        houses.house_table_profile(spark, data_dir).collect(),
        key=lambda row: row.ordinal,
    ) == [
        (name, i, len(houses_pdf), 11, column.isna().sum(), column.min(), column.max())
        for i, (name, column) in enumerate(houses_pdf.items())
    ]
    preview = to_pandas(houses.house_first_rows(spark, data_dir), "row_no")
    assert list(preview.pop("row_no")) == [1, 2, 3, 4, 5]
    np.testing.assert_array_equal(preview, houses_pdf.head().reset_index())
    scaled = to_pandas(houses.house_min_max_scaling(spark, data_dir), "house_id")
    np.testing.assert_allclose(scaled[FEATURES], min_max_scale(houses_pdf))
    np.testing.assert_array_equal(scaled.above_median, houses_pdf.above_median)


def test_split_has_exact_sizes(spark, data_dir):
    split = to_pandas(houses.house_holdout_split(spark, data_dir), "house_id")
    ids = read_houses(data_dir).index
    assert list(split.house_id) == list(ids)
    assert dict(split.three_way.value_counts()) == expected_split_sizes(len(ids))
    assert list(split.two_way) == [
        "train" if subset == "train" else "holdout" for subset in split.three_way
    ]
    for _, subset in split.groupby("three_way"):
        assert_uniform_sample(subset.house_id, ids)


def test_approximate_neighbors_have_high_recall(spark, data_dir):
    points = min_max_scale(read_houses(data_dir).dropna(subset=FEATURES))
    pairs = to_pandas(
        houses.house_approximate_neighbors(spark, data_dir),
        "house_id",
        "distance",
        "neighbor_id",
    )
    assert list(pairs.house_id) == list(points.index.repeat(5)) and list(
        pairs.rank_no
    ) == [1, 2, 3, 4, 5] * len(points)
    assert (pairs.house_id != pairs.neighbor_id).all() and not pairs.duplicated(
        ["house_id", "neighbor_id"]
    ).any()
    offsets = (
        points.loc[pairs.house_id].to_numpy() - points.loc[pairs.neighbor_id].to_numpy()
    )
    np.testing.assert_allclose(pairs.distance, np.linalg.norm(offsets, axis=1))
    matrix = points.to_numpy()
    kth_distances = np.repeat(
        [
            np.partition(np.linalg.norm(matrix - point, axis=1), 5)[5]
            for point in matrix
        ],
        5,
    )
    assert (pairs.distance <= kth_distances + 1e-9).mean() >= 0.98
    assert (pairs.distance <= 1.25 * kth_distances + 1e-9).all()


def test_network_learns_and_reports_correct_metrics(spark, medium_dir, tmp_path):
    result = to_pandas(houses.house_price_network(spark, medium_dir, str(tmp_path)))
    assert dict(result.subset.value_counts()) == expected_split_sizes(
        len(read_labeled_houses(medium_dir))
    )
    assert (result.predicted == (result.probability > 0.5)).all()
    accuracy = (result.predicted == result.above_median).groupby(result.subset).mean()
    assert accuracy["test"] >= 0.85
    reported = to_pandas(spark.read.parquet(f"{tmp_path}/subsets"), "subset")
    np.testing.assert_allclose(reported.accuracy, accuracy)

    loss_history = to_pandas(
        houses.house_network_loss_history(spark, medium_dir), "epoch"
    )
    acc_history = to_pandas(
        houses.house_network_accuracy_history(spark, medium_dir, f"{tmp_path}/model"),
        "epoch",
    )
    assert loss_history.merge(acc_history).equals(
        to_pandas(spark.read.parquet(f"{tmp_path}/loss_history"), "epoch")
    )
    assert list(acc_history.iloc[-1][["accuracy", "val_accuracy"]]) == list(
        accuracy[["train", "validation"]]
    )
    assert list(loss_history.epoch) == list(range(1, 101))
    losses = -np.log(
        np.abs(1 - result.above_median - result.probability).clip(1e-7, 1 - 1e-7)
    )
    initial_losses, final_losses = (
        loss_history[["loss", "val_loss"]].iloc[[0, -1]].to_numpy()
    )
    np.testing.assert_allclose(
        final_losses,
        losses.groupby(result.subset).mean()[["train", "validation"]],
        rtol=1e-5,
    )
    assert (final_losses < 0.5).all() and (final_losses < initial_losses).all()


@pytest.mark.parametrize("data_dir", ["small_dir", "odd_dir"], indirect=True)
def test_kernel_svm_matches_exact_solution(spark, data_dir):
    result = to_pandas(
        houses.house_price_kernel_svm(spark, data_dir), "house_id"
    ).set_index("house_id")
    points = min_max_scale(read_labeled_houses(data_dir))
    train = result[result.subset == "train"]
    assert (
        list(result.index) == list(points.index)
        and len(train) == expected_split_sizes(len(points))["train"]
    )
    assert (result.join(points).groupby(FEATURES).margin.nunique() == 1).all()
    features = points.loc[train.index].to_numpy()
    intervals = class_intervals(train.above_median.to_numpy())
    kernel = (features @ features.T / (10 * features.var())) ** 3
    exact, _ = support_vector_solution(kernel, *intervals, np.ones(len(train)))
    actual_loss, exact_loss = (
        interval_losses(margins, *intervals).mean() for margins in (train.margin, exact)
    )
    assert actual_loss == pytest.approx(exact_loss, abs=0.003)


def test_kernel_svm_is_accurate_on_test_set(spark, medium_dir):
    test = to_pandas(
        houses.house_price_kernel_svm(spark, medium_dir).where("subset = 'test'")
    )
    assert (test.predicted == (test.margin > 0)).all()
    assert (test.predicted == test.above_median).mean() >= 0.85


def test_network_job_resumes_after_interrupted_report_write(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write_once = Report.write_once

    def interrupt_predictions_write(report, section, df):
        if section == "predictions":
            (tmp_path / section).mkdir()
            raise InterruptedError
        return original_write_once(report, section, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Report, "write_once", interrupt_predictions_write)
        houses.house_price_network(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert houses.house_price_network(spark, odd_dir, str(tmp_path)).count() == len(
            read_labeled_houses(odd_dir)
        )
    assert sorted(path.name for path in tmp_path.glob("*-*")) == ["predictions-2"]
