"""Tests for tree models fit on frequency-weighted rows and for count-based classifiers (OneR, naive Bayes)."""

import numpy as np
import pytest

from tallyframe.models.count_tables import (
    CategoryCounts,
    fit_naive_bayes,
    fit_one_rule,
    gaussian_log_likelihood_ratios,
)
from tallyframe.models.trees import fit_forest, fit_tree
from tests.support import physical_plan, to_pandas, create_spark_df


@pytest.fixture(scope="module")
def repetitive(spark):
    """Return a skewed, low-cardinality DataFrame in which most rows share the same feature values."""
    rng = np.random.default_rng(9)
    a, b = rng.integers(0, 4, (2, 6_000)) * (rng.random(6_000) < 0.5)
    return create_spark_df(
        spark,
        key=range(6_000),
        a=a,
        b=b,
        y=(rng.random(6_000) < 0.1 + 0.13 * (a + b)).astype(int),
    )


def test_leaf_probability_equals_training_positive_rate(repetitive):
    scored = to_pandas(
        fit_tree(repetitive, ["a", "b"], "y", seed=1, max_depth=3).transform(repetitive)
    )
    positive_rates = scored.groupby("probability").y.mean()
    assert len(positive_rates) > 2
    np.testing.assert_allclose(positive_rates, positive_rates.index)


def test_forest_is_accurate_on_frequent_rows(repetitive):
    forest = fit_forest(
        repetitive, ["a", "b"], "y", key="key", seed=1, max_depth=5, n_trees=10
    )
    scored = to_pandas(forest.transform(repetitive))
    assert abs(scored.probability.mean() - scored.y.mean()) < 0.02
    assert ((scored.probability > 0.5) == (scored.a + scored.b > 3))[
        scored.a + scored.b != 3
    ].all()


@pytest.mark.parametrize("seed", [1, 2, 42])
def test_forest_predicts_majority_class_in_large_nearly_balanced_groups(spark, seed):
    positive_pcts = [44, 46, 47, 48, 52, 54, 56, 58]
    label_expr = f"int(id DIV 8 % 100 < array{tuple(positive_pcts)}[id % 8]) AS y"
    df = spark.range(80_000).selectExpr(
        "id", "id % 2 AS a", "id DIV 2 % 2 AS b", "id DIV 4 % 2 AS c", label_expr
    )
    forest = fit_forest(
        df, ["a", "b", "c"], "y", key="id", seed=seed, max_depth=8, n_trees=20
    )
    assert list(
        to_pandas(forest.transform(df.where("id < 8")), "id").probability > 0.5
    ) == [p > 50 for p in positive_pcts]


def test_null_is_a_category_and_unseen_categories_use_fallback(spark):
    train_df = create_spark_df(
        spark, a=[1, 1, None, 2, 2], b=[7] * 5, y=[1, 1, 0, 0, 1]
    )
    test_df = create_spark_df(
        spark, key=[0, 1, 2, 3, 4], a=[1, None, 2, 9, 9], b=[7] * 5
    )
    counts = CategoryCounts.of(train_df, ["b", "a"], "y")
    rule = fit_one_rule(counts)
    assert (
        rule.feature,
        list(to_pandas(rule.transform(test_df), "key").predicted),
    ) == ("a", [1, 0, 0, 1, 1])

    joint_pos = 3 / 5 * np.array([3, 1, 2, 1, 1]) / 6
    joint_neg = 2 / 5 * np.array([1, 2, 2, 1, 1]) / 5
    scored_df = fit_naive_bayes(counts).transform(test_df)
    np.testing.assert_allclose(
        to_pandas(scored_df, "key").probability, joint_pos / (joint_pos + joint_neg)
    )
    assert "Exchange" not in physical_plan(scored_df)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_naive_bayes_probability_equals_label(spark, label):
    df = create_spark_df(spark, key=[0, 1], a=[1, 2], size=[3.0, 4.0], y=[label] * 2)
    model = fit_naive_bayes(
        CategoryCounts.of(df, ["a"], "y"),
        gaussian_log_likelihood_ratios(df, ["size"], "y"),
    )
    assert {row.probability for row in model.transform(df).collect()} == {label}
