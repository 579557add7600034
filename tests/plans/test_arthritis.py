"""Tests for the arthritis feature selectors and classifiers that cannot be expressed in SQL."""

import math
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyframe.plans import DEFAULT_SEED, arthritis
from tallyframe.plans.arthritis.classifiers import TrainingSet
from tallyframe.plans.arthritis.grid import CLASSIFIERS
from tallyframe.plans.arthritis.interviews import is_labelled, read_interviews
from tests.support import run_sql, run_sql_to_pandas, to_pandas

IS_TRAIN = "coalesce(arthritis IN (0, 1) AND interviewed_at < '2018-09-01', false)"
MODEL_QUERIES = [
    arthritis.arthritis_decision_tree,
    arthritis.arthritis_random_forest,
    arthritis.arthritis_neural_network,
]


def interviews(data_dir, condition):
    return run_sql_to_pandas(
        data_dir,
        f"SELECT DISTINCT * FROM health_interviews WHERE {condition} ORDER BY interview_id",
    )


def test_subset_selection_adds_best_feature_until_merit_stops_improving(
    spark, data_dir
):
    pdf = interviews(data_dir, "arthritis IN (0, 1)").filter(regex="^[qm]_|arthritis")
    pdf.update(pdf.filter(regex="^m_") // 10)

    def entropy(*columns):
        probabilities = pdf.groupby(list(columns), dropna=False).size() / len(pdf)
        return -(probabilities * np.log2(probabilities)).sum()

    entropies = {name: entropy(name) for name in pdf}
    symmetric_uncertainty = {
        (a, b): (
            2 - 2 * entropy(a, b) / (entropies[a] + entropies[b])
            if entropies[a] + entropies[b]
            else 0
        )
        for a, b in combinations(sorted(pdf), 2)
    }

    def merit(subset):
        redundancy = sum(
            symmetric_uncertainty[pair] for pair in combinations(sorted(subset), 2)
        )
        return sum(
            symmetric_uncertainty["arthritis", name] for name in subset
        ) / math.sqrt(len(subset) + 2 * redundancy)

    steps = to_pandas(arthritis.arthritis_subset_selection(spark, data_dir), "step_no")
    selected, remaining = [], set(pdf) - {"arthritis"}
    for step in steps.itertuples():
        assert step.feature == max(
            sorted(remaining), key=lambda name: merit([*selected, name])
        )
        selected.append(step.feature)
        remaining.remove(step.feature)
        assert (step.step_no, step.merit) == (
            len(selected),
            pytest.approx(merit(selected)),
        )
    assert (
        max(merit([*selected, name]) for name in remaining) <= merit(selected) + 1e-12
    )


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_classifier_meets_accuracy_threshold_on_holdout(spark, medium_dir, query):
    result = to_pandas(query(spark, medium_dir))
    labelled = result[result.arthritis.isin([0, 1])]
    assert (labelled.predicted == labelled.arthritis).mean() >= 0.82


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_classifier_scores_all_non_training_rows_without_label_leakage(
    spark, odd_dir, tmp_path, query
):
    result = to_pandas(query(spark, odd_dir), "interview_id")
    passthrough_cols = ["interview_id", "arthritis"]
    np.testing.assert_array_equal(
        result[passthrough_cols],
        interviews(odd_dir, f"NOT {IS_TRAIN}")[passthrough_cols],
    )
    assert (
        result.probability.between(0, 1).all()
        and (result.predicted == (result.probability > 0.5)).all()
    )

    relabel_sql = f"SELECT * REPLACE (if({IS_TRAIN}, arthritis, 99) AS arthritis) FROM health_interviews ORDER BY m_age"
    pq.write_table(
        run_sql(odd_dir, relabel_sql), tmp_path / "health_interviews.parquet"
    )
    assert result.probability.equals(
        to_pandas(query(spark, str(tmp_path)), "interview_id").probability
    )


def test_every_grid_combination_beats_majority_class_baseline(spark, medium_dir):
    grid = to_pandas(arthritis.arthritis_selector_classifier_grid(spark, medium_dir))
    test = interviews(medium_dir, f"arthritis IN (0, 1) AND NOT {IS_TRAIN}")
    assert (
        grid.pivot(index="selector", columns="classifier", values="accuracy")
        .notna()
        .sum()
        .sum()
        == len(grid)
        == 24
    )
    assert set(zip(grid.n_train, grid.n_test)) == {
        (len(interviews(medium_dir, IS_TRAIN)), len(test))
    }
    assert (grid.groupby("selector").features.nunique() == 1).all()
    assert (grid.features[grid.selector != "subset"].str.count(",") == 4).all()
    assert (
        grid.accuracy.min() >= test.arthritis.value_counts(normalize=True).max() + 0.1
    )


def test_grid_accuracies_match_row_level_predictions(spark, small_dir):
    labelled_df = read_interviews(spark, small_dir).where(is_labelled())
    train = TrainingSet(labelled_df.where("is_train"))
    test = labelled_df.where("NOT is_train")
    for row in (
        arthritis.arthritis_selector_classifier_grid(spark, small_dir)
        .where("selector = 'subset'")
        .collect()
    ):
        predictions = to_pandas(
            CLASSIFIERS[row.classifier](
                train, test, row.features.split(","), DEFAULT_SEED
            )
        )
        assert row.accuracy == pytest.approx(
            (predictions.predicted == predictions.arthritis).mean()
        ), row.classifier


def test_grid_falls_back_to_majority_class_when_no_feature_is_selected(
    spark, odd_dir, tmp_path
):
    single_class_sql = f"SELECT * REPLACE (if({IS_TRAIN}, 1, arthritis) AS arthritis) FROM health_interviews"
    pq.write_table(
        run_sql(odd_dir, single_class_sql), tmp_path / "health_interviews.parquet"
    )
    grid = to_pandas(arthritis.arthritis_selector_classifier_grid(spark, str(tmp_path)))
    assert len(grid) == 24 and set(grid.features[grid.selector == "subset"]) == {""}
    positive_rate = interviews(
        odd_dir, f"arthritis IN (0, 1) AND NOT {IS_TRAIN}"
    ).arthritis.mean()
    assert np.allclose(
        grid.accuracy[(grid.selector == "subset") | (grid.classifier != "network")],
        positive_rate,
    )


def compute_naive_bayes_odds(train, test, features):
    class_counts = train.arthritis.value_counts()
    odds = np.full(len(test), class_counts[1] / class_counts[0])
    for name in features:
        for label, power in ((1, 1), (0, -1)):
            counts = (
                test[name]
                .map(train[name][train.arthritis == label].value_counts())
                .fillna(0)
            )
            odds *= (
                (counts.to_numpy(float) + 1)
                / (class_counts[label] + train[name].nunique())
            ) ** power
    return odds


def test_mixed_naive_bayes_multiplies_categorical_and_gaussian_likelihoods(
    spark, small_dir
):
    train, test = (
        interviews(small_dir, condition) for condition in (IS_TRAIN, f"NOT {IS_TRAIN}")
    )
    categorical_defaults = dict.fromkeys(train.filter(regex="^q_"), -1)
    odds = compute_naive_bayes_odds(
        train.fillna(categorical_defaults),
        test.fillna(categorical_defaults),
        categorical_defaults,
    )
    for name in train.filter(regex="^m_"):
        for label, power in ((1, 1), (0, -1)):
            observed = train[name][train.arthritis == label].dropna().to_numpy(float)
            z = (
                test[name].to_numpy(float, na_value=np.nan) - observed.mean()
            ) / observed.std()
            odds *= np.nan_to_num(np.exp(-z * z / 2) / observed.std(), nan=1.0) ** power
    actual = to_pandas(
        arthritis.arthritis_mixed_naive_bayes(spark, small_dir), "interview_id"
    )
    np.testing.assert_allclose(actual.probability, odds / (1 + odds))


def test_cross_validation_selects_features_and_fits_on_training_folds_only(
    spark, data_dir
):
    pdf = (
        interviews(data_dir, "arthritis IN (0, 1)")
        .filter(regex="^[qm]_|arthritis")
        .astype(float)
    )
    pdf.update(pdf.filter(regex="^m_") // 10)
    pdf, folds = pdf.fillna(-99), pdf.groupby("arthritis").cumcount() % 10 + 1
    actual = to_pandas(
        arthritis.arthritis_cross_validation(spark, data_dir), "interview_id"
    )
    assert list(actual.fold) == list(folds) and list(actual.arthritis) == list(
        pdf.arthritis
    )

    def entropy(rows, *columns):
        probabilities = rows.value_counts(list(columns), normalize=True)
        return -(probabilities * np.log2(probabilities)).sum()

    def gain_ratio(rows, name):
        split_entropy = entropy(rows, name)
        return (
            round(
                (
                    split_entropy
                    + entropy(rows, "arthritis")
                    - entropy(rows, name, "arthritis")
                )
                / split_entropy,
                9,
            )
            if split_entropy
            else 0
        )

    for fold, rows in actual.groupby("fold"):
        train = pdf[folds != fold]
        ranked = sorted(
            (-gain_ratio(train, name), name) for name in pdf if name != "arthritis"
        )
        features = sorted(name for _, name in ranked[:5])
        odds = compute_naive_bayes_odds(train, pdf[folds == fold], features)
        assert set(rows.features) == {",".join(features)}
        np.testing.assert_allclose(rows.probability, odds / (1 + odds))
        np.testing.assert_allclose(
            rows.fold_accuracy, ((odds > 1) == rows.arthritis).mean()
        )
